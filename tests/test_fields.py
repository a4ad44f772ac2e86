import pytest
from pyspark.sql.types import StructType

from docforge.errors import ConfigError, FieldError
from docforge.operators.fields import conform_to_schema, rename_columns
from docforge.sinks.mapping import mapping_schema
from tests.support import to_multiset, make_df


def test_rename_by_position_or_by_mapping(spark):
    df = make_df(spark, "a int, b int", [(1, 2)])
    assert rename_columns(df, ["x", "y"]).first().asDict() == {"x": 1, "y": 2}
    assert rename_columns(df, {"a": "b", "b": "a"}).first().asDict() == {"b": 1, "a": 2}


@pytest.mark.parametrize(
    ("names", "message"),
    [
        (["x"], "1 field names for 2"),
        (["x", "x"], "twice"),
        (["x", "X"], "twice"),
        ({"a": "b"}, "twice"),
        ({"c": "x"}, "unknown"),
    ],
)
def test_invalid_rename_is_rejected(spark, names, message):
    with pytest.raises(FieldError, match=message):
        rename_columns(make_df(spark, "a int, b int", []), names)


def test_conform_reorders_fields_and_widens_types_recursively(spark):
    df = make_df(
        spark,
        "items array<struct<a: int, b: int>>, id int",
        [([{"a": 1, "b": 2}, None], -3)],
    )
    target_schema = StructType.fromDDL(
        "id string, items array<struct<b: bigint, a: string>>"
    )
    conformed_df = conform_to_schema(df, target_schema)
    assert conformed_df.schema.simpleString() == target_schema.simpleString()
    assert to_multiset(conformed_df) == to_multiset([("-3", [(2, "1"), None])])


def test_conform_reports_all_schema_mismatches(spark):
    df = make_df(
        spark,
        "id bigint, title string, spare int, tags array<struct<name: string>>",
        [],
    )
    with pytest.raises(FieldError) as exc_info:
        conform_to_schema(
            df,
            StructType.fromDDL(
                "id int, title double, price double, tags array<struct<Name: string>>"
            ),
        )
    for message in (
        "missing field price",
        "extra field spare",
        "field id is bigint and cannot become int",
        "field title is string",
        "missing field tags.Name",
        "extra field tags.name",
    ):
        assert message in str(exc_info.value)


def test_mapping_schema_supports_object_nested_and_list_fields():
    properties = {
        "at": {"type": "date"},
        "owner": {"properties": {"id": {"type": "long"}}},
        "lines": {"type": "nested", "properties": {"n": {"type": "integer"}}},
        "tags": {"type": "keyword", "meta": {"list": "true"}},
    }
    assert mapping_schema({"mappings": {"properties": properties}}).simpleString() == (
        "struct<at:string,owner:struct<id:bigint>,lines:array<struct<n:int>>,tags:array<string>>"
    )


@pytest.mark.parametrize(
    "index", [{}, [], {"mappings": {"properties": {"place": {"type": "geo_shape"}}}}]
)
def test_invalid_mapping_is_rejected(index):
    with pytest.raises(ConfigError):
        mapping_schema(index)
