"""Which dimensions are small enough to be sent to every executor."""

from silverline.operators.enrich import dimension_stats, fits_broadcast


def test_broadcast_depends_on_rows_and_bytes(spark):
    dim = spark.createDataFrame([(1, "a" * 1000), (2, "é"), (2, None)], "id bigint, name string")
    size = 3 * 2 * 8 + 1000 + 2
    assert fits_broadcast(dim, 3, size)
    assert not fits_broadcast(dim, 2, size)
    assert not fits_broadcast(dim, 3, size - 1)
    assert fits_broadcast(dim.limit(0), 0, 0)
    assert dimension_stats({"d": (dim, "id"), "none": (dim.limit(0), "id")}) == {"d": (3, 1, size), "none": (0, 0, 0)}
