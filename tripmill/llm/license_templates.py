"""Licence notice and grant templates, labelled by SPDX identifier."""

from __future__ import annotations

from itertools import product

# Creative Commons licence terms, and the name of each version's jurisdiction-neutral variant.
_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}


def _commons_names(code: str, version: str) -> tuple[str, str]:
    terms = (
        _COMMONS_TERMS[code]
        if version == "4.0"
        else _COMMONS_TERMS[code].replace("NoDerivatives", "NoDerivs")
    )
    return (
        f"CC {code} {version}",
        f"a Creative Commons {terms} {version} {_COMMONS_VERSIONS[version]} License",
    )


# Licence names used in one-line notices. These notices differ by only a word or two, so a licence
# that is missing here may be misclassified as the most similar listed one.
_NAMES = {
    "MIT": ("the MIT License",),
    "Apache-1.1": ("the Apache License, Version 1.1",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "BSD-4-Clause": ("the BSD 4-Clause License",),
    "ISC": ("the ISC License",),
    "Zlib": ("the zlib License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "Artistic-2.0": ("the Artistic License, version 2.0",),
    "EPL-1.0": ("the Eclipse Public License, version 1.0",),
    "EPL-2.0": ("the Eclipse Public License, version 2.0",),
    "CDDL-1.0": ("the Common Development and Distribution License, Version 1.0",),
    "EUPL-1.2": ("the European Union Public Licence, version 1.2",),
    "ODbL-1.0": ("the Open Database License, version 1.0",),
    "OFL-1.1": ("the SIL Open Font License, Version 1.1",),
    "BUSL-1.1": ("the Business Source License, version 1.1",),
    "Elastic-2.0": ("the Elastic License, version 2.0",),
    "SSPL-1.0": ("the Server Side Public License, version 1",),
    "MPL-1.1": ("the Mozilla Public License, version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "GFDL-1.2": ("the GNU Free Documentation License, version 1.2",),
    "GFDL-1.3": ("the GNU Free Documentation License, version 1.3",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    **{
        f"CC-{code}-{version}": _commons_names(code, version)
        for code, version in product(_COMMONS_TERMS, _COMMONS_VERSIONS)
    },
}
_NOTICE_OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

# The grant clause of each licence, as published.
GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": f"""{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU_GRANT.format("General", 2),
    "GPL-3.0": _GNU_GRANT.format("General", 3),
    "LGPL-2.1": _GNU_GRANT.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General", 3),
    "AGPL-3.0": _GNU_GRANT.format("Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *GRANTS.items(),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NAMES),
    *(
        (spdx, f"{opening} {name}")
        for spdx, names in _NAMES.items()
        for name in names
        for opening in _NOTICE_OPENINGS
    ),
)
