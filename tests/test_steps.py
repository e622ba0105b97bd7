"""Test individual steps and options against hand-computed values. The input lines are synthetic."""

from civicprep.cli import main
from civicprep.plans.steps import queries
from tests.building import make_delivery_rows, write_input_tables
from tests.comparing import assert_rows_equal


def test_normalizes_missing_values_in_all_selected_housing_columns(spark, tmp_path):
    tables = write_input_tables(
        tmp_path, {"housing_indexed": make_delivery_rows(["1" + ", " * 41])}
    )
    assert_rows_equal(queries.normalize_missing(spark, tables), [(0, *["(null)"] * 10)])


def test_strips_quotes_and_commas_from_all_selected_shooting_columns(spark, tmp_path):
    tables = write_input_tables(
        tmp_path, {"shooting_indexed": make_delivery_rows(["1" + ',"1,5"' * 21])}
    )
    assert_rows_equal(queries.strip_quotes_commas(spark, tables), [(0, *["15"] * 8)])


def test_missing_value_threshold_is_configurable(spark, tmp_path):
    rows = [
        {"boro": "x", "precinct": "1", "vic_sex": "F"},
        {"boro": "y", "precinct": "2"},
    ] + [{"boro": "z"}] * 2
    tables = write_input_tables(tmp_path, {"shootings": rows})
    main(
        [
            "query",
            "drop_sparse_columns",
            tables,
            "--max-share",
            "0.5",
            "--result",
            f"{tmp_path}/result",
        ],
        spark,
    )
    retained_columns = spark.read.parquet(f"{tmp_path}/result").where("kept")
    assert_rows_equal(
        retained_columns.select("column_name"), [("boro",), ("precinct",)]
    )
