"""Tests for ZIP archive and extract file ingestion. The corrupt archives and malformed lines are synthetic."""

import hashlib
import io
import zipfile
from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from registry_lake.loading import queries as loading
from registry_lake.loading.queries import DEFAULT_TIMESTAMP
from registry_lake.plans import gold
from registry_lake.schemas import BRONZE_COMPANIES, BRONZE_PARTNERS, COMPANY_LAYOUT
from registry_lake.sources import delimited, zip_tasks
from registry_lake.sources import queries as sources
from registry_lake.sources.archives import list_archives, members, unpack
from registry_lake.sources.datasets import read_table
from registry_lake.storage.results import read_published
from registry_lake.streaming.queries import stream_archive_ingest
from tests import plain_python
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    make_archive_rows,
    table_rows,
    make_zip,
)


@pytest.fixture
def archives(folder):
    return table_rows(folder, "zip_archives")


@pytest.mark.parametrize("table", ["bronze_companies", "bronze_partners"])
def test_bronze_loads(spark, folder, archives, table):
    expected = [
        (*row, DEFAULT_TIMESTAMP, "2025_01")
        for row in getattr(plain_python, table)(archives)
    ]
    assert expected
    assert to_multiset(getattr(loading, table)(spark, folder)) == to_multiset(expected)


def test_records_with_extra_fields_are_quarantined(spark, folder, archives):
    expected = [
        (*origin, "too_long", len(fields))
        for kind, (_, field_count) in plain_python.FORMATS.items()
        for origin, fields in plain_python.records(archives, kind)
        if len(fields) > field_count
    ]
    assert expected
    assert to_multiset(
        row[:4] for row in loading.bronze_quarantine(spark, folder).collect()
    ) == to_multiset(expected)


def test_full_run_report_matches_sql_over_bronze_rows(spark, folder, archives, dataset):
    def add_ingestion_timestamp(spec, rows):
        return [
            dict(zip(spec.columns, (*row, DEFAULT_TIMESTAMP), strict=True))
            for row in rows
        ]

    bronze_dir = dataset(
        bronze_empresas=add_ingestion_timestamp(
            BRONZE_COMPANIES, plain_python.bronze_companies(archives)
        ),
        bronze_socios=add_ingestion_timestamp(
            BRONZE_PARTNERS, plain_python.bronze_partners(archives)
        ),
    )
    assert_matches_sql(
        gold.report(loading.registry_full_run(spark, folder)),
        "stream_company_report",
        bronze_dir,
    )


def test_archive_audit_matches_reference(spark, folder, archives):
    def build_audit_row(archive):
        member_records = plain_python.data_members(archive)
        width_diffs = [
            len(fields) - plain_python.FORMATS[archive["kind"]][1]
            for records in member_records.values()
            for fields in records
        ]
        conditions = {
            "no_content": archive["zip_bytes"] is None,
            "damaged": plain_python.members(archive) is None,
            "missing_member": not member_records,
            "empty": not width_diffs,
            "ok": True,
        }
        earlier_duplicate_ids = [
            other["archive_id"]
            for other in archives
            if other["archive_id"] < archive["archive_id"]
            and other["zip_bytes"] == archive["zip_bytes"] is not None
        ]
        counts = (
            len(member_records),
            len(width_diffs),
            sum(n < 0 for n in width_diffs),
            sum(n > 0 for n in width_diffs),
        )
        status = next(filter(conditions.get, conditions))
        return (
            archive["archive_id"],
            status,
            *counts,
            min(earlier_duplicate_ids, default=None),
        )

    assert to_multiset(sources.archive_audit(spark, folder)) == to_multiset(
        map(build_audit_row, archives)
    )


def test_streaming_ingests_each_archive_as_separate_load(spark, folder, archives):
    def summarize_load(archive):
        rows = [
            *plain_python.bronze_companies([archive]),
            *plain_python.bronze_partners([archive]),
        ]
        companies = {row[0] for row in rows} - {None}
        return (
            archive["archive_id"],
            archive["kind"],
            archive["received_at"],
            len(rows),
            len(companies),
        )

    assert to_multiset(stream_archive_ingest(spark, folder)) == to_multiset(
        map(summarize_load, archives)
    )


def test_unpack_is_idempotent(spark, folder, archives, tmp_path):
    def hash_landing_files():
        files = (path for path in (tmp_path / "landing").rglob("*") if path.is_file())
        return {path: hashlib.sha256(path.read_bytes()).hexdigest() for path in files}

    expected = [
        (archive["archive_id"], name, len(content), hashlib.sha256(content).hexdigest())
        for archive in archives
        for name, content in (plain_python.members(archive) or {}).items()
    ]
    assert to_multiset(
        sources.unpack_archives(spark, folder, str(tmp_path))
    ) == to_multiset(expected)
    initial_hashes = hash_landing_files()
    assert sorted(initial_hashes.values()) == sorted(row[3] for row in expected)
    sources.unpack_archives(spark, folder, str(tmp_path))
    assert hash_landing_files() == initial_hashes
    unreadable_ids = {
        archive["archive_id"]
        for archive in archives
        if plain_python.members(archive) is None
    }
    assert {
        row.archive_id
        for row in read_published(spark, f"{tmp_path}/unreadable").collect()
    } == unreadable_ids


def test_zip_member_scan_matches_reference(spark, folder, archives):
    expected = [
        (*fields, *origin)
        for origin, fields in plain_python.loadable_records(archives, "socios")
    ]
    assert to_multiset(
        sources.zip_member_scan(spark, folder).drop("received_at")
    ) == to_multiset(expected)


def test_landing_folder_scan_matches_reference(spark, folder, archives, tmp_path):
    names_by_id = {
        archive["archive_id"]: archive["archive_name"] for archive in archives
    }
    rows = sources.landing_folder_scan(
        spark, folder, f"{tmp_path}/with space"
    ).collect()
    actual = [
        ((f"{names_by_id[row.archive_id]}/{row.member_path}", row.source_pos), row[:7])
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(
        plain_python.loadable_records(archives, "empresas")
    )


def test_unpack_prevents_path_traversal_and_name_collisions(spark, dataset, tmp_path):
    names = ["../../up", f"{tmp_path}/absolute", "..", "a", "a/b", "a_b", "x" * 400]
    folder = dataset(
        zip_archives=make_archive_rows(
            ("outros", make_zip({name: name for name in names}))
        )
    )
    assert sources.unpack_archives(spark, folder, f"{tmp_path}/out").count() == len(
        names
    )
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert sorted(
        path.read_text() for path in (tmp_path / "out/landing/1").iterdir()
    ) == sorted(names)


def test_unpack_is_parallel_and_atomic_per_archive(spark, tmp_path):
    member_contents = {
        f"part/{number}.txt": f"text {number:02d}" for number in range(20)
    }
    valid_zip = make_zip({"part/": "", **member_contents}, zipfile.ZIP_STORED)
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    for name, content in {
        "sound": valid_zip,
        "altered": valid_zip.replace(b"text 1", b"test 1"),
        "bare": make_zip({}),
    }.items():
        (input_dir / f"{name}.zip").write_bytes(content)
    archives_df = list_archives(spark, str(input_dir))
    partition_ids_df = (
        members(archives_df.filter("archive_name = 'sound.zip'"))
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() > 4

    manifest_df, unreadable_df = unpack(archives_df, f"{tmp_path}/landing")
    assert to_multiset(manifest_df.select("member_path", "byte_count")) == to_multiset(
        (name, 7) for name in member_contents
    )
    assert to_multiset(unreadable_df.drop("archive_id")) == {
        ("altered.zip", "damaged"): 1
    }
    assert [path.read_text() for path in sorted(tmp_path.glob("landing/*/*"))] == list(
        member_contents.values()
    )


def read_archive_records(content):
    """Return the records in an archive, or None if listing or reading it reports a fault."""
    archive = {"kind": "empresas", "zip_bytes": content, "zip_path": None}
    archive_row, *member_rows = zip_tasks.list_members(
        {"empresas": ".EMPRECSV"}, False, archive
    )
    blocks = [
        block
        for member in member_rows
        for block in zip_tasks.read_member({**archive, **member})
    ]
    if any(row.get("fault") for row in (archive_row, *blocks)):
        return None
    return [
        record for block in blocks for record in block["records"].flatten().to_pylist()
    ]


@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corrupt_archive_never_raises_or_returns_altered_records(compression):
    text = "".join(f"{number};NAME\n" for number in range(20))
    valid_zip = make_zip({"a.EMPRECSV": text}, compression)
    corrupt_zips = [
        valid_zip[:offset] + bytes([byte ^ 0x55]) + valid_zip[offset + 1 :]
        for offset, byte in enumerate(valid_zip)
    ]
    assert read_archive_records(valid_zip) == text.encode().split()
    for content in corrupt_zips + [
        valid_zip[:length] for length in range(len(valid_zip))
    ]:
        assert read_archive_records(content) in (None, text.encode().split())


def test_archive_with_corrupt_member_is_rejected(spark, dataset):
    member_contents = {
        "a.EMPRECSV": "1;SOUND\n2;;;;;;;LONG",
        "b.EMPRECSV": "3;ALTERED\n" + "4;FILLER\n" * 100_000,
    }
    corrupt_zip = make_zip(member_contents, zipfile.ZIP_STORED).replace(
        b"ALTERED", b"ALTERES"
    )
    folder = dataset(
        zip_archives=make_archive_rows(
            ("empresas", corrupt_zip), ("empresas", make_zip({"c.EMPRECSV": "5;KEPT"}))
        )
    )
    assert [row.cnpj for row in loading.bronze_companies(spark, folder).collect()] == [
        "5"
    ]
    assert loading.bronze_quarantine(spark, folder).isEmpty()
    expected_audit = [(1, "damaged", 0, 0, 0, 0, None), (2, "ok", 1, 1, 1, 0, None)]
    assert to_multiset(sources.archive_audit(spark, folder)) == to_multiset(
        expected_audit
    )


@pytest.mark.parametrize("compression", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_unbalanced_quote_does_not_affect_subsequent_records(monkeypatch, compression):
    text = '1;5" PIPES\n"2";"CUT\n"3";"OK"\n4;"TWO\r\n\n""LINES";"AND\nMORE"\r\n5;"OPEN\n6;X'
    expected = [
        b'1;5" PIPES',
        b'"2";"CUT',
        b'"3";"OK"',
        b'4;"TWO\r\n\n""LINES";"AND\nMORE"',
        b'5;"OPEN',
        b"6;X",
    ]
    for chunk_bytes in range(1, 2 * len(text) + 3):
        monkeypatch.setattr(zip_tasks, "CHUNK_BYTES", chunk_bytes)
        assert (
            read_archive_records(
                make_zip(
                    {"z.TXT": "first", "a.EMPRECSV": f"{text}\n{text}"}, compression
                )
            )
            == expected * 2
        )


def test_quoted_field_supports_many_line_breaks(spark, dataset):
    name = "A" + "LINE\n" * 150_000 + "Z"
    folder = dataset(
        zip_archives=make_archive_rows(
            ("empresas", make_zip({"a.EMPRECSV": f'1;FIRST\n2;"{name}"\n3;LAST'}))
        )
    )
    bronze_df = loading.bronze_companies(spark, folder).select(
        "source_pos", "razao_social"
    )
    assert to_multiset(bronze_df) == to_multiset([(1, "FIRST"), (2, name), (3, "LAST")])


def test_unclosed_quote_does_not_cause_unbounded_buffering():
    content = b'1;"OPEN\n' + b"2;PLAIN\n" * 500_000
    blocks = list(
        zip_tasks.iter_record_blocks(io.BytesIO(content), io.BytesIO(content))
    )
    assert (
        sum(map(len, blocks)) == 500_001
        and max(map(len, blocks)) <= zip_tasks.CHUNK_BYTES // 8 + 1
    )


@pytest.mark.parametrize("as_file", [False, True])
def test_archive_members_are_distributed_across_partitions(
    spark, dataset, as_if_large, tmp_path, as_file
):
    content = make_zip({f"{number}.EMPRECSV": f"{number};NAME" for number in range(12)})
    (tmp_path / "Empresas.zip").write_bytes(content)
    archives_df = read_table(
        spark,
        dataset(zip_archives=make_archive_rows(("empresas", content))),
        "zip_archives",
    )
    members_df = members(
        list_archives(spark, str(tmp_path)) if as_file else archives_df,
        [COMPANY_LAYOUT],
    )
    member_rows = (
        members_df.withColumn("task", spark_partition_id())
        .filter("member_path IS NOT NULL")
        .collect()
    )
    assert len(member_rows) == 12 and len({row.task for row in member_rows}) > 3


def test_records_are_numbered_across_blocks(spark, dataset):
    count = zip_tasks.CHUNK_BYTES // 5
    text = "".join(f'{number};"A\nB"\n\n' for number in range(1, count + 1))
    folder = dataset(
        zip_archives=make_archive_rows(("empresas", make_zip({"a.EMPRECSV": text})))
    )
    bronze_df = loading.bronze_companies(spark, folder)
    assert to_multiset(bronze_df.select("cnpj", "source_pos")) == to_multiset(
        (str(number), number) for number in range(1, count + 1)
    )


def test_line_numbers_are_preserved_across_file_splits(
    spark, empty, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    edge_case_lines = {7: "", 100: 'x"y', 200: ";" * 7}
    lines = [
        edge_case_lines.get(number, f'{number};"AÇÃO\r;\\"') for number in range(1, 301)
    ]
    (tmp_path / "in/sub").mkdir(parents=True)
    for name, line_ending in {
        "a.EMPRECSV": "\n",
        "sub/a.EMPRECSV": "\r\n",
        "b.SOCIOCSV": "\n",
    }.items():
        (tmp_path / "in" / name).write_bytes(line_ending.join(lines).encode("latin-1"))

    companies_df = sources.csv_company_scan(
        spark, empty, f"{tmp_path}/out", extract_dir=f"{tmp_path}/in"
    )
    expected = [
        (str(number), "AÇÃO\r;\\", None, number)
        for number in range(1, 301)
        if number not in edge_case_lines
    ]
    assert to_multiset(
        companies_df.select("cnpj", "razao_social", "cod_porte", "source_pos")
    ) == to_multiset(expected * 2)
    quarantine_df = read_published(spark, f"{tmp_path}/out").select(
        "source_pos", "defect", "line_text"
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [
            (100, "bad_quoting", edge_case_lines[100]),
            (200, "too_long", edge_case_lines[200]),
        ]
        * 2
    )


def test_null_tokens_are_opt_in_and_large_fields_are_parsed(spark):
    line = b'NA;"' + b'a""' * 200_000 + b'"'
    lines_df = spark.createDataFrame(
        [("a.EMPRECSV", line)], "source_file string, line_bytes binary"
    )
    for layout, cnpj in (
        (COMPANY_LAYOUT, "NA"),
        (replace(COMPANY_LAYOUT, null_tokens=("NA",)), None),
    ):
        row = delimited.parse_records(lines_df, layout).first()
        assert (row.cnpj, row.razao_social) == (cnpj, 'a"' * 200_000)
