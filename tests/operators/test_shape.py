import pytest
from pyspark.sql import functions as F
from bestiary.operators.materialize import Measured, materialize_with_size
from bestiary.operators.shape import project, rename, with_plain_names
from bestiary.schemas import SchemaError
from tests.comparison import rows_of
from tests.faults import inject_task_failures


@pytest.fixture
def headed(spark):
    return spark.sql("SELECT 1 AS ID, 'Ice' AS `Type 1`, 65 AS `Sp. Attack`")


def test_column_names_with_spaces_and_dots_are_treated_literally(headed):
    assert rows_of(project(headed, ["Sp. Attack", "Type 1"])) == [(65, "Ice")]
    assert with_plain_names(headed).columns == ["id", "type_1", "sp_attack"]


def test_rename_can_swap_column_names(headed):
    assert rename(headed, {"ID": "Type 1", "Type 1": "ID"}).first()["ID"] == "Ice"


def test_rejects_unknown_columns_and_name_collisions(headed):
    with pytest.raises(SchemaError, match="Sp. Defense"):
        project(headed, ["ID", "Sp. Defense"])
    with pytest.raises(SchemaError, match="Type 2"):
        rename(headed, {"Type 2": "type_2"})
    with pytest.raises(SchemaError, match="twice"):
        rename(headed, {"Type 1": "id"})


@pytest.mark.parametrize(
    "value", ["text", "array(array(text))", "struct(1, struct(text))", "map(1, text)"]
)
def test_measured_size_includes_strings_at_any_nesting_depth(spark, value):
    df = (
        spark.range(10)
        .selectExpr("id", "repeat('é', 500) AS text")
        .selectExpr("id", f"{value} AS `a.b`")
    )
    measured = materialize_with_size(df)
    assert 10_000 < measured.size_bytes < 12_000
    assert measured.select("id").size_bytes < 500


def test_strings_of_unknown_length_are_not_considered_small(spark):
    count_only = Measured(spark.range(3).selectExpr("id", "'text' AS name"), count=3)
    assert not count_only.is_small
    assert count_only.select("id").is_small


def test_retried_tasks_are_not_double_counted(spark):
    measured = materialize_with_size(
        inject_task_failures(spark.range(1000, numPartitions=4)), total=F.sum("id")
    )
    assert (measured.count, measured.figures, measured.rows.count()) == (
        1000,
        {"total": 499_500},
        1000,
    )
