"""Test that content digests are cheap to compute and remain compatible with existing ledgers."""

import re

from pyspark.sql.functions import col, xxhash64

from terrace.sources.landing import content_digests
from tests.support import physical_plan, write_file


def test_digest_is_exact_hash_sum_without_per_line_decimal_cast(spark, lake):
    file = write_file(f"{lake}/numbers.csv", *map(str, range(500)))
    hashes = spark.range(500).select(xxhash64(col("id").cast("string"))).collect()
    digests = content_digests(spark, [file])
    assert not re.search(r"partial_sum\(cast\(.* as decimal", physical_plan(digests))
    assert digests.first().digest == f"500 {sum(row[0] for row in hashes)}"
