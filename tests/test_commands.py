"""End-to-end tests for the preparation commands on text files. All lines, valid or malformed, are synthetic."""

import pytest

from civicprep.cli import build_parser, main
from civicprep.operators.encoding import CodeTable
from civicprep.plans.exports import HOUSING_HEADER, SHOOTING_HEADER
from civicprep.plans.prepare import full_run, reports
from civicprep.statements import render_statement
from tests.building import make_housing_line
from tests.comparing import assert_matches_sql, assert_rows_equal, read_folder_text

SHOOTINGS = """\
101,01/15/2020,x,BRONX,x,x,x,x,"STORE, CORNER",true,x,x,x,x,x,x,"1,006,343","234,270",40.81,-73.92,POINT (-73.92 40.81)
102,01/15/2020,x,BRONX,x,x,x,x,x,true,x,x,x,x,x,x,"1,006,343","234,270",40.81,-73.92,POINT (-73.92 40.81)
103,01/15/2020,x,Bronx,x,x,x,x,x,true,x,x,x,x,x,x,"1,006,343","234,270",40.81,-73.92,POINT (-73.92 40.81)
104,3/4/2006,x,QUEENS,,x,x,x,(null),FALSE,x,x,x,x,x,x,1,2,,-73.80,POINT (-73.80 40.70)
105,12/32/2023,x,BROOKLYN,x,x,x,x,x,Y,x,x,x,x,x,x,3,4,40.65,-73.95,
106,n/a,x,MANHATTAN,x,x,x,x,x,false,x,x,x,x,x,x,5,6,(null),(null),(null)
107,07/04/2021,x,,x,x,x,x,x, true,x,x,x,x,x,x,7,8,40.60,-74.10,POINT (-74.10 40.60)
108,06/01/2019,x,BRONX,x,x,x,x,x,false
""".splitlines()
CLEANED_SHOOTINGS = """\
OCCUR_DATE,BORO,STATISTICAL_MURDER_FLAG,X_COORD_CD,Y_COORD_CD,Latitude,Longitude,Lon_Lat
01/15/2020,bronx,1,1006343,234270,40.81,-73.92,point (-73.92 40.81)
01/15/2020,bronx,1,1006343,234270,40.81,-73.92,point (-73.92 40.81)
07/04/2021,(null),2,7,8,40.60,-74.10,point (-74.10 40.60)
3/4/2006,queens,0,1,2,(null),-73.80,point (-73.80 40.70)
"""

CLOSED_VIOLATION_FIELDS = {
    "violation_class": "A",
    "current_status": "VIOLATION CLOSED",
    "violation_status": "Close",
    "rent_impairing": "N",
}
HOUSING = [
    make_housing_line(
        violation_id="101",
        borough="BRONX",
        description='"Wall, Door"',
        **CLOSED_VIOLATION_FIELDS,
    ),
    make_housing_line(violation_id="102", borough="Bronx", **CLOSED_VIOLATION_FIELDS),
    make_housing_line(
        violation_id="103",
        postcode="",
        violation_class=" c ",
        inspection_date="3/4/2006",
    )[:-12]
    + ",,,,,,",
    make_housing_line(
        violation_id="104", borough="QUEENS", description='"Say ""Hi"" Now"'
    ),
    make_housing_line(
        violation_id="105", inspection_date="12/31/2023", latitude="(null)"
    ),
    "106,x,x",
]
REPAIRED_HOUSING = [
    line.replace('"Wall, Door"', "wall door").lower()
    for line in HOUSING
    if "Say" not in line
]
CLEANED_HOUSING = """\
Borough,StreetName,Postcode,Class,InspectionDate,CurrentStatus,ViolationStatus,RentImpairing,Latitude,Longitude,POINT
bronx,x,x,1,01/15/2020,0,0,0,40.81,-73.92,POINT (40.81 -73.92)
x,x,(null),3,3/4/2006,-1,-1,-1,40.81,-73.92,POINT (40.81 -73.92)
"""


def format_null_report(counts: dict[int, int]) -> list[str]:
    return sorted(f"Column{position}\t{count}" for position, count in counts.items())


EXPECTED_OUTPUTS = {
    "housing_preprocessed": REPAIRED_HOUSING,
    "housing_nulls": format_null_report(
        dict.fromkeys(range(4, 42), 1) | dict.fromkeys((11, 34, *range(36, 42)), 2)
    ),
    "housing_dates": ["FirstDate\t03/04/2006", "LastDate\t12/31/2023"],
    "housing_missing_coords": [
        f"MissingCoordinatesRow\t{row_number}" for row_number in (3, 4, 5)
    ],
    "housing_unique_val": ["violation closed", "x"],
    "housing_cleaned": CLEANED_HOUSING.splitlines(),
    "shooting_indexed": [
        f"{row_number},{line}" for row_number, line in enumerate(SHOOTINGS, 1)
    ],
    "shooting_nulls": format_null_report(
        dict.fromkeys((4, 5, 9, *range(11, 19)), 1) | {19: 3, 20: 2, 21: 3}
    ),
    "shooting_dates": ["FirstDate\t03/04/2006", "LastDate\t01/01/2024"],
    "shooting_missing_coords": [
        f"MissingCoordinatesRow\t{row_number}" for row_number in (4, 5, 8)
    ],
    "shooting_cleaned": CLEANED_SHOOTINGS.splitlines(),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a directory containing both raw exports."""
    (tmp_path / "housing").mkdir()
    (tmp_path / "housing" / "1.csv").write_text(
        "\n".join([HOUSING_HEADER, *HOUSING[:2], HOUSING_HEADER, HOUSING[2]])
    )
    (tmp_path / "housing" / "2.csv").write_text("\n".join(HOUSING[3:]))
    (tmp_path / "shooting.csv").write_text("\n".join([SHOOTING_HEADER, *SHOOTINGS]))
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()], spark
    )


def assert_outputs(output_dir) -> None:
    for name, lines in EXPECTED_OUTPUTS.items():
        assert sorted(read_folder_text(output_dir / name).splitlines()) == sorted(
            lines
        ), name


def test_individual_commands_produce_all_outputs(run, tmp_path):
    run("preprocess-housing @/housing @/out/housing")
    for dataset, source in (("housing", "housing"), ("shooting", "shooting.csv")):
        run(f"index-{dataset} @/{source} @/out/{dataset}")
        for job in ("profile", "clean", "export"):
            run(f"{job}-{dataset} @/out/{dataset}_indexed @/out/{dataset}")
    assert_outputs(tmp_path / "out")
    assert (
        read_folder_text(tmp_path / "out/shooting_nulls").splitlines()
        == EXPECTED_OUTPUTS["shooting_nulls"]
    )
    assert (tmp_path / "out/housing_sorted/cleaned.csv").read_text() == CLEANED_HOUSING
    assert (
        tmp_path / "out/shooting_sorted/cleaned.csv"
    ).read_text() == CLEANED_SHOOTINGS


def test_resumed_run_skips_completed_outputs(run, tmp_path, monkeypatch):
    original_publish = reports.publish_report

    def fail_on_dates(report, rows, path):
        if report == reports.DATES:
            raise ConnectionError("storage went away")
        original_publish(report, rows, path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(reports, "publish_report", fail_on_dates)
        run("prepare-all @/housing @/shooting.csv @/out")
    completed_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "out").glob("*/*")
    }
    assert not (tmp_path / "out/housing_dates").exists()

    run("prepare-all @/housing @/shooting.csv @/out")
    assert_outputs(tmp_path / "out")
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in completed_mtimes.items()
    )


def test_stages_run_individually(run, spark, tmp_path):
    run("prepare-all @/housing @/shooting.csv @/out --stage index_shooting")
    run("prepare-all @/housing @/shooting.csv @/out --stage clean_shooting")
    assert sorted(path.name for path in (tmp_path / "out").glob("[!_.]*")) == [
        "shooting_cleaned",
        "shooting_indexed",
    ]
    with pytest.raises(ValueError, match="polish"):
        full_run.run_prepare_all(spark, "a", "b", "c", stages=["polish"])


def test_resume_rejects_outputs_from_different_sources(run):
    run("prepare-all @/housing @/shooting.csv @/out --stage preprocess_housing")
    with pytest.raises(FileExistsError, match="other sources"):
        run("prepare-all @/housing/1.csv @/shooting.csv @/out")


def test_resume_rejects_changed_input_files_or_codes(run, spark, tmp_path):
    run("prepare-all @/housing @/shooting.csv @/out --stage preprocess_housing")
    paths = (f"{tmp_path}/{name}" for name in ("housing", "shooting.csv", "out"))
    with pytest.raises(FileExistsError, match="codes"):
        full_run.run_prepare_all(
            spark, *paths, severities=CodeTable({"violation closed": 1}, -1)
        )
    (tmp_path / "housing" / "late.csv").write_text("1,2,3")
    with pytest.raises(FileExistsError, match="files"):
        run("prepare-all @/housing @/shooting.csv @/out")


def test_only_option_writes_single_report(run, tmp_path):
    (tmp_path / "numbered.txt").write_text(
        "\n".join(EXPECTED_OUTPUTS["shooting_indexed"])
    )
    run("profile-shooting @/numbered.txt @/out/shooting --only dates")
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["shooting_dates"]
    assert (
        read_folder_text(tmp_path / "out/shooting_dates").splitlines()
        == EXPECTED_OUTPUTS["shooting_dates"]
    )


@pytest.mark.parametrize(
    ("command", "taken"),
    [
        ("preprocess-housing", "preprocessed"),
        ("index-shooting", "indexed"),
        ("profile-housing", "unique_val"),
        ("clean-shooting", "cleaned"),
        ("export-housing", "sorted"),
        ("load-housing", "quarantine"),
    ],
)
def test_command_fails_before_writing_if_any_output_exists(
    run, tmp_path, command, taken
):
    (tmp_path / f"out/x_{taken}").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        run(f"{command} @/housing @/out/x")
    assert [path.name for path in (tmp_path / "out").iterdir()] == [f"x_{taken}"]


def test_quote_inspection(run, tmp_path):
    run("inspect-quotes @/housing @/x")
    assert read_folder_text(tmp_path / "x_segments") == "1\t4\n3\t1\n7\t1\n"
    assert read_folder_text(tmp_path / "x_quoted").splitlines() == HOUSING[:1]


def test_every_line_is_loaded_or_quarantined(run, spark, tmp_path):
    invalid_lines = [
        make_housing_line(violation_id="x7"),
        make_housing_line(description='5" pipe'),
        make_housing_line() + ",",
    ]
    (tmp_path / "housing" / "3.csv").write_text("\n".join(invalid_lines))
    run("load-housing @/housing @/x")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/x_table").select("violation_id", "description"),
        [
            (101, "Wall, Door"),
            (102, "x"),
            (103, "x"),
            (104, 'Say "Hi" Now'),
            (105, "x"),
        ],
    )
    reasons = ("bad_violation_id", "malformed_quotes", "too_many_fields")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/x_quarantine").selectExpr(
            "right(file_name, 5)", "reason", "line"
        ),
        [
            ("2.csv", "too_few_fields", HOUSING[5]),
            *(("3.csv", *pair) for pair in zip(reasons, invalid_lines)),
        ],
    )


def test_dropped_lines_are_saved_with_drop_reason(run, spark, tmp_path):
    run("housing-fates @/housing @/x")
    outcomes = [
        row.fate
        for row in spark.read.parquet(f"{tmp_path}/x_fates")
        .orderBy("line_pos")
        .collect()
    ]
    assert outcomes == [
        "header",
        "kept",
        "duplicate",
        "header",
        "kept",
        "bad_quotes",
        "no_coordinates",
        "short",
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/x_dropped").select("fate", "line"),
        zip(outcomes[5:], HOUSING[3:]),
    )


def test_recovers_records_with_line_breaks_or_escaped_quotes(run, spark, tmp_path):
    (tmp_path / "housing" / "3.csv").write_text(
        make_housing_line(borough="EAST", description='"Wall,\nDoor"')
    )
    run("rejoin-housing @/housing @/x")
    run("preprocess-housing @/x_rejoined @/x")
    repaired_line = make_housing_line(borough="east", description="wall door")
    assert sorted(read_folder_text(tmp_path / "x_preprocessed").splitlines()) == sorted(
        [*REPAIRED_HOUSING, repaired_line]
    )

    run("clean-housing-lossless @/housing @/x")
    boroughs = [
        line.split(",")[0]
        for line in read_folder_text(tmp_path / "x_lossless").splitlines()
    ]
    assert sorted(boroughs) == ["Borough", "bronx", "east", "queens", "x"]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/x_malformed").select("line"), [(HOUSING[5],)]
    )


def test_validates_delivered_files_and_loads_shootings(run, spark, tmp_path):
    run("check-delivery @/housing @/shooting.csv @/files")
    files_df = spark.read.parquet(f"{tmp_path}/files")
    assert_rows_equal(
        files_df.select(
            "dataset", "header_count", "starts_with_header", "short_count", "good_count"
        ),
        [
            ("housing", 2, True, 0, 3),
            ("housing", 0, False, 1, 2),
            ("shooting", 1, True, 1, 7),
        ],
    )
    run("load-shooting @/shooting.csv @/x")
    loaded_df = spark.read.parquet(f"{tmp_path}/x_table").where(
        "incident_key IN (101, 108)"
    )
    expected = [(21, "STORE, CORNER", "1,006,343"), (10, "x", None)]
    assert_rows_equal(loaded_df.select("width", "place_desc", "x_coord_cd"), expected)


def test_realigned_line_is_cleaned_like_valid_line(run, tmp_path):
    valid_fields = {
        "apartment": "flat 3d",
        "story": "3",
        "block": "15581",
        "lot": "80",
        **CLOSED_VIOLATION_FIELDS,
    }
    lines = [make_housing_line(**valid_fields)] * 20 + [
        make_housing_line(**valid_fields | {"apartment": "flat 3d, rear"})
    ]
    (tmp_path / "numbered.txt").write_text(
        "\n".join(f"{row_number},{line}" for row_number, line in enumerate(lines, 1))
    )
    run("realign-housing @/numbered.txt @/x")
    run("clean-housing @/x_realigned @/x")
    assert read_folder_text(tmp_path / "x_cleaned").splitlines()[1:] == [
        "x,x,x,1,01/15/2020,0,0,0,40.81,-73.92,POINT (40.81 -73.92)"
    ]


def test_deliveries_are_appended_to_stored_table(run, spark, tmp_path):
    (tmp_path / "numbered.txt").write_text(f"1,{HOUSING[1]}")
    run("append-housing @/housing/1.csv @/store --start-from @/numbered.txt")
    run("append-housing @/housing @/store")
    stored_df = spark.read.parquet(f"{tmp_path}/store").selectExpr(
        "Borough", "right(first_file, 5)"
    )
    assert_rows_equal(stored_df, [("bronx", None), ("x", "1.csv")])


def test_register_is_merged_compacted_and_exported(run, spark, odd_tables, tmp_path):
    run(
        f"merge-updates {odd_tables}/violation_updates.parquet @/first --start-from {odd_tables}/violations.parquet"
    )
    run("compact-register @/first @/second")
    run("export-register @/second @/current")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/current"),
        render_statement("merge_violation_updates"),
        odd_tables,
    )


def test_stored_code_table_overrides_built_in_codes(run, spark, tmp_path):
    spark.sql("SELECT 'x' AS status, 7 AS severity").write.parquet(f"{tmp_path}/codes")
    (tmp_path / "numbered.txt").write_text(f"1,{make_housing_line()}")
    run("clean-housing @/numbered.txt @/x --status-codes @/codes")
    assert read_folder_text(tmp_path / "x_cleaned").splitlines()[1].split(",")[5] == "7"


def test_query_writes_result_and_output_tables(run, spark, data_dir, tmp_path):
    run(
        f"query validate_violations {data_dir}/sf0.001 --result @/result --output @/checked"
    )
    failed_rows = (
        spark.read.parquet(f"{tmp_path}/result")
        .select("violation_id")
        .distinct()
        .collect()
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/checked/verdict=quarantined").select(
            "violation_id"
        ),
        failed_rows,
    )
    violations_df = spark.read.parquet(
        f"{data_dir}/sf0.001/violations.parquet"
    ).distinct()
    valid_rows = violations_df.where(
        ~violations_df.violation_id.isin([row.violation_id for row in failed_rows])
    ).collect()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/checked/verdict=valid").drop("broken_rules"),
        valid_rows,
    )


def test_help_lists_commands():
    assert "stream-reopen-alerts" in build_parser().format_help()
