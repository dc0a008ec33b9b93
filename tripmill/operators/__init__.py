"""Generic table operators, independent of the ride and movie datasets.

They cover operations that Spark lacks, or would run in a single task when the data is heavily skewed
towards one key. Anything that is already a single DataFrame call is written inline at the call site.
"""
