"""End-to-end pipeline tests on a manually verified delivery. All companies and people are fictional."""

import json
from datetime import datetime

import pytest

from registry_lake import cli
from registry_lake.errors import (
    InvalidArchivesError,
    TypeConversionError,
    IncompleteStageError,
)
from registry_lake.loading import gate, queries
from registry_lake.loading.recovery import count_gold_source_rows
from registry_lake.loading.runs import STAGES, backfill, run_archives, run_records
from registry_lake.plans import gold
from registry_lake.rules import Rules
from registry_lake.sources.archives import UNRECOGNISED, resolve_archives
from registry_lake.sources.database import SETTINGS_PREFIX, Database
from registry_lake.sources.datasets import read_layer
from registry_lake.storage.lake import Lake
from registry_lake.storage.results import read_published
from tests.helpers import assert_matches_sql, to_multiset, data_files, make_zip

JANUARY = datetime(2025, 1, 15, 12)
FEBRUARY = datetime(2025, 2, 15, 12)

COMPANIES_CSV = """\
"00000001";"  AÇÃO LTDA ";"2062";"49";"1000,50";"03";""
"00000002";"BETA; ""B"" SA";"2046";"10";"0,00";"03";""
"00000003";"GAMA ME";"2135";"50";"";"01";""
"00000004";"DELTA SA";"2046";"10";"25,00";"";""
"00000005";"";"2062";"49";"1,00";"02";""
"00000001";"LATER COPY";"2062";"49";"9,00";"04";""
"""
PARTNERS_CSV = """\
"00000001";"2";"JOÃO";"***111111**";"49";"20200229";"4";"BRASIL";"";"";"00"
"00000001";"2";"SAME MASK";"***111111**";"49";"20200301";"4";"CHILE";"";"";"00"
"00000001";"3";"KIM";"***222222**";"37";"00000000";"5";"PERU";"";"";"00"
"00000002";"2";"ANA";"***333333**";"22";"20190101";"3";"*BRA*";"";"";"00"
"00000002";"2";"NO MASK";"333333";"22";"20190102";"3";"CHILE";"";"";"00"
"00000004";"2";"RUI";"***444444**";"22";"20180101";"6";"";"";"";"00"
"00000004";"2";"EVA";"***555555**";"22";"20180101";"6";"";"";"";"00"
"00000004";"3";"NO DOCUMENT";"";"37";"20180101";"6";"CHILE";"";"";"00"
"00000099";"2";"ORPHAN";"***666666**";"22";"20170101";"2";"BRASIL";"";"";"00"
"""
EXPECTED_REPORT = [
    ("00000001", 2, True, True),
    ("00000002", 1, False, False),
    ("00000003", 0, False, False),
    ("00000004", 2, False, False),
]


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "new files"
    inbox_dir.mkdir()
    (inbox_dir / "Empresas0.zip").write_bytes(make_zip({"a.EMPRECSV": COMPANIES_CSV}))
    (inbox_dir / "Socios 0.zip").write_bytes(make_zip({"a.SOCIOCSV": PARTNERS_CSV}))
    return inbox_dir


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, f"{tmp_path}/the lake")


@pytest.fixture
def run(spark, inbox, lake):
    return lambda timestamp=JANUARY, **options: run_archives(
        spark, str(inbox), lake.root, timestamp, **options
    )


def report(lake, as_of=None):
    return sorted(
        map(tuple, gold.report(lake.gold_companies.snapshot(as_of)).collect())
    )


def get_row_counts(stage_reports):
    return [
        (stage.rows_read, stage.rows_offered, stage.rows_written)
        for stage in stage_reports
    ]


def test_run_builds_expected_report_and_is_idempotent(run, lake):
    assert get_row_counts(run()) == [
        (6, 6, 6),
        (9, 9, 8),
        (6, 5, 4),
        (8, 7, 6),
        (10, 4, 4),
    ]
    assert report(lake) == EXPECTED_REPORT
    assert lake.bronze_partners.read().first().source_file == "Socios 0.zip/a.SOCIOCSV"
    files = data_files(lake.root)
    assert {path.parent.name for path in files} == {"load_month=2025_01"}
    assert all(stage_report.already_done for stage_report in run())
    assert data_files(lake.root) == files


def test_later_run_appends_snapshots_without_inflating_counts(run, lake):
    run()
    files = data_files(lake.root)
    run(FEBRUARY)
    assert files.items() < data_files(lake.root).items()
    assert report(lake) == report(lake, datetime(2025, 2, 1)) == EXPECTED_REPORT
    assert report(lake, datetime(2025, 1, 1)) == []
    inflated_df = gold.aggregate_across_snapshots(
        lake.silver_companies.read(), lake.silver_partners.read()
    )
    assert [row.total_socios for row in inflated_df.orderBy("cnpj").collect()] == [
        8,
        4,
        0,
        8,
    ]


def test_stages_run_individually_with_separate_timestamps(run, lake):
    for minute, stage in enumerate(STAGES):
        assert [
            stage_report.stage
            for stage_report in run(JANUARY.replace(minute=minute), only=[stage])
        ] == [stage]
    assert report(lake) == EXPECTED_REPORT


def test_gold_requires_both_silver_tables(run):
    for timestamp in (JANUARY, FEBRUARY):
        with pytest.raises(IncompleteStageError):
            run(timestamp, only=set(STAGES) - {"silver_partners"})
        assert [stage_report.already_done for stage_report in run(timestamp)] == [
            True,
            True,
            True,
            False,
            False,
        ]


def test_rules_are_configurable(run, lake):
    run(
        rules=Rules(
            required_partner_fields=("cnpj",), newest_wins=True, target_min_partners=1
        )
    )
    assert report(lake) == [
        ("00000001", 2, True, False),
        ("00000002", 1, True, True),
        ("00000003", 0, False, False),
        ("00000004", 3, True, False),
    ]


@pytest.mark.parametrize(
    "content, error",
    [
        (b"", InvalidArchivesError),
        (b"cut off", InvalidArchivesError),
        (make_zip({"LEIAME.TXT": ""}), InvalidArchivesError),
        (
            make_zip({"b.EMPRECSV": "00000006;F;2062;49;1.000,50;01;"}),
            TypeConversionError,
        ),
    ],
)
def test_strict_run_fails_on_invalid_input_and_leaves_no_rows(
    run, lake, inbox, content, error
):
    (inbox / "Empresas1.zip").write_bytes(content)
    with pytest.raises(error):
        run(strict=True)
    assert not data_files(f"{lake.root}/bronze/empresas")
    assert lake.gold_companies.read().isEmpty()


@pytest.mark.parametrize(
    "new_name, complaint",
    [("2025_Socios0.zip", "known kind"), ("Socios0.part", "kind socios")],
)
def test_strict_run_requires_recognised_archive_of_each_kind(
    run, lake, inbox, new_name, complaint
):
    (inbox / "Socios 0.zip").rename(inbox / new_name)
    with pytest.raises(InvalidArchivesError, match=complaint):
        run(strict=True)
    assert lake.gold_companies.read().isEmpty()


def test_lenient_run_reports_empty_and_unrecognised_archives(run, lake, inbox):
    (inbox / "Socios1.ZIP").write_bytes(b"")
    (inbox / "2025_Socios0.zip").write_bytes(make_zip({"a.SOCIOCSV": PARTNERS_CSV}))
    assert [
        stage_report.faulty_archives for stage_report in run(only=["bronze_partners"])
    ] == [1]
    expected_faults = {
        "socios": ("Socios1.ZIP", "no_content"),
        UNRECOGNISED: ("2025_Socios0.zip", UNRECOGNISED),
    }
    for kind, fault in expected_faults.items():
        assert to_multiset(
            lake.faulty_archives(kind).read().select("archive_name", "fault")
        ) == to_multiset([fault])


def test_rejected_delivery_reports_all_errors_and_loads_nothing(spark, lake, inbox):
    invalid_archives = {
        "no_content": b"",
        "damaged": b"cut off",
        "missing_member": make_zip({"a.SOCIOCSV": PARTNERS_CSV}),
        "empty": make_zip({"a.EMPRECSV": "\n\r\n"}),
    }
    for name, content in invalid_archives.items():
        (inbox / name).write_bytes(content)
    patterns = [
        f"{inbox}/{name}"
        for name in ("Empresas*", "Empresas0.zip", "absent", *invalid_archives)
    ]
    with pytest.raises(
        gate.DeliveryRejectedError, match="no file of kind socios"
    ) as exc_info:
        gate.admit(lake, resolve_archives(spark, {"empresas": patterns}), JANUARY)
    assert exc_info.value.inspection.files == {"empresas": 6, "socios": 0}
    rejections = read_published(spark, f"{lake.root}/refused").collect()
    reasons = {row.archive_name.rpartition("/")[2]: row.status for row in rejections}
    assert reasons == {name: name for name in ("absent", *invalid_archives)}
    assert not any(table.finished_loads() for table in lake.tables)


def test_cli_admit_publish_and_withdraw(spark, inbox, lake, settings, capsys):
    def run_cli(*args):
        cli.main(list(map(str, args)))
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    partners_path = (inbox / "Socios 0.zip").rename(inbox / "Empresas by name only")
    admit_args = [
        "admit",
        lake.root,
        "--stamp",
        JANUARY.isoformat(),
        "--companies",
        inbox / "*.zip",
        "--partners",
    ]
    with pytest.raises(SystemExit, match="absent"):
        run_cli(*admit_args, inbox / "Socios*")
    assert (
        len(run_cli(*admit_args, partners_path)) == 5
        and report(lake) == EXPECTED_REPORT
    )

    settings({f"{SETTINGS_PREFIX}url": Database.embedded(spark).url})
    for expected_inserted in (4, 0):
        publish_output = run_cli("publish", lake.root)
        assert [
            (table["rows_offered"], table["rows_inserted"]) for table in publish_output
        ] == [(4, expected_inserted)] * 2
    withdraw_output = run_cli(
        "withdraw", lake.root, JANUARY.isoformat(), "--stamp", FEBRUARY.isoformat()
    )
    assert withdraw_output == [{"bronze_companies": 6, "bronze_partners": 8}]
    assert report(lake) == [] and report(lake, JANUARY) == EXPECTED_REPORT


def test_lenient_run_reports_invalid_archives_records_and_values(run, lake, inbox):
    (inbox / "Empresas1.zip").write_bytes(b"cut off")
    (inbox / "Empresas2.zip").write_bytes(
        make_zip({"b.EMPRECSV": '6;F;206-2;49;1.000,50\n7;G;;;;;;\n8;5" PIPES'})
    )
    (stage_report,) = run(only=["bronze_companies"])
    assert get_row_counts([stage_report]) == [(9, 7, 7)]
    assert (
        stage_report.faulty_archives,
        stage_report.quarantined_records,
        stage_report.unconvertible_values,
    ) == (1, 2, 2)
    faults_df = lake.faulty_archives("empresas").read().select("archive_name", "fault")
    assert to_multiset(faults_df) == to_multiset([("Empresas1.zip", "damaged")])
    quarantined_df = (
        lake.quarantined_records("empresas").read().select("source_pos", "defect")
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [(2, "too_long"), (3, "bad_quoting")]
    )


def test_empty_input_writes_no_data(spark, empty, lake):
    assert (
        get_row_counts(run_archives(spark, empty, lake.root, JANUARY))
        == [(0, 0, 0)] * 5
    )
    assert not data_files(lake.root)


def test_rows_read_are_reported_when_all_are_filtered_out(run, inbox):
    (inbox / "Empresas0.zip").write_bytes(make_zip({"a.EMPRECSV": "00000001;;2062"}))
    assert get_row_counts(run(only=["bronze_companies", "silver_companies"])) == [
        (1, 1, 1),
        (1, 0, 0),
    ]


def test_run_reports_expected_row_counts(spark, awkward, lake):
    stage_reports = run_records(lake, *read_layer(spark, awkward, "raw"), JANUARY)
    assert get_row_counts(stage_reports) == get_row_counts(
        queries.stage_row_counts(spark, awkward).collect()
    )


def test_cli_run_report_declare_and_query(
    spark, inbox, lake, awkward, tmp_path, capsys
):
    cli.main(["run", str(inbox), lake.root, "--stamp", "2025-01-15T12:00"])
    assert [
        json.loads(line)["stage"] for line in capsys.readouterr().out.splitlines()
    ] == list(STAGES)
    cli.main(["report", lake.root, "--output", f"{tmp_path}/report"])
    assert to_multiset(spark.read.parquet(f"{tmp_path}/report")) == to_multiset(
        EXPECTED_REPORT
    )
    cli.main(["declare", lake.root, "--prefix", "cli_"])
    assert spark.sql("SELECT cnpj FROM cli_gold.empresas WHERE doc_alvo").collect() == [
        ("00000001",)
    ]
    cli.main(["query", "target_rollup", awkward, "--output", f"{tmp_path}/rollup"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/rollup"), "target_rollup", awkward
    )
