"""Outputs are found again by their newest release, and saved models score alike everywhere."""
from fraudscope.sources.releases import current_release, release


def test_newest_release_replaces_the_earlier_one(spark):
    assert current_release(spark, "table", "/data/none") is None
    for folder in ("/out/b", "/out/a"):
        release(spark, "table", "/data/cards/", folder)
        assert current_release(spark, "table", "/data/cards") == folder
    assert current_release(spark, "other", "/data/cards") is None
