import pytest

from tripmill.sources.drop_folder import DropFolder


def test_names_requires_full_match_and_includes_empty_files(spark, tmp_path):
    for name in ("b.csv", "a.csv", "a.csv.tmp"):
        (tmp_path / name).touch()
    assert DropFolder(spark, str(tmp_path)).names(r"\w\.csv") == ["a.csv", "b.csv"]


def test_names_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DropFolder(spark, str(tmp_path / "nowhere")).names(".*")


def test_position_preserves_line_order_across_splits_and_part_files(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [f"line {number}" for number in range(500)]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "b.csv").mkdir()
    (tmp_path / "b.csv" / "part-1").write_text("\n".join(lines[:10]))
    (tmp_path / "b.csv" / "part-2").write_text("\n".join(lines[10:]))

    lines_df = (
        DropFolder(spark, str(tmp_path))
        .read_lines(["a.csv", "b.csv"])
        .orderBy("file_name", "position")
    )
    assert [(row.file_name, row.line) for row in lines_df.collect()] == [
        (name, line) for name in ("a.csv", "b.csv") for line in lines
    ]
