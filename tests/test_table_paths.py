import pytest

from playmetrics.sources.tables import read_table


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_tables_are_found_by_any_spelling_of_the_path(spark, root, scheme):
    assert read_table(spark, scheme + root, "activity_log").count() > 0
    assert read_table(spark, scheme + root + "/missing", "activity_log").count() == 0
