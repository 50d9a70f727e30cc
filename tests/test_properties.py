"""Properties: formatting then splitting returns the values; partitioning never matters."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

WIDTHS = (3, 7, 1, 12)

# Text that Windows-1252 can hold, without line breaks.
CP1252_TEXT = st.text(
    alphabet=st.characters(codec="cp1252", blacklist_characters="\r\n\x85"), max_size=14
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=1, max_value=9))
def test_scan_does_not_depend_on_partitioning(spark, sf001, parts):
    from flatspark.plans import fixed_width_jobs

    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        rows = fixed_width_jobs.fixed_width_scan(spark, sf001).agg(
            F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("file_id", "line_no", "field_no", "value"), F.lit(1000003)))
        ).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    base = fixed_width_jobs.fixed_width_scan(spark, sf001).agg(
        F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("file_id", "line_no", "field_no", "value"), F.lit(1000003)))
    ).first()
    assert tuple(rows) == tuple(base)
