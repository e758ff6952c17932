"""Row-by-row reference implementations of the archive jobs for tests, using only the standard library."""

import csv
import io
import re
import zipfile
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

FORMATS = {"empresas": (".EMPRECSV", 7), "socios": (".SOCIOCSV", 11)}


def members(archive):
    """Return the archive's file contents keyed by name, or None if it is not a valid ZIP file."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"] or b""))
    except zipfile.BadZipFile:
        return None
    return {
        entry.filename: zip_file.read(entry)
        for entry in zip_file.infolist()
        if not entry.is_dir()
    }


def data_members(archive):
    """Return the parsed CSV records of each data file in the archive, keyed by name."""
    suffix = FORMATS[archive["kind"]][0] if archive["kind"] in FORMATS else ()
    return {
        name: [
            fields
            for fields in csv.reader(
                io.StringIO(content.decode("latin-1"), ""), delimiter=";"
            )
            if fields
        ]
        for name, content in (members(archive) or {}).items()
        if name.endswith(suffix)
    }


def records(archives, kind):
    """Return all records of the given kind in file order, as ((source file, position), fields) pairs."""
    return sorted(
        ((f"{archive['archive_name']}/{name}", position), fields)
        for archive in archives
        if archive["kind"] == kind
        for name, member_records in data_members(archive).items()
        for position, fields in enumerate(member_records, start=1)
    )


def loadable_records(archives, kind):
    """Like ``records``, but skip records with too many fields and use None for empty or missing fields."""
    n_columns = FORMATS[kind][1]
    for lineage, fields in records(archives, kind):
        if len(fields) <= n_columns:
            yield lineage, [field or None for field in fields] + [None] * (
                n_columns - len(fields)
            )


def _parse_int(text):
    return (
        int(text)
        if re.fullmatch(r"[+-]?\d+", text or "") and -(2**31) <= int(text) < 2**31
        else None
    )


def _parse_money(text):
    if re.fullmatch(r"[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?", text or ""):
        amount = Decimal(text.replace(",", ".")).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        return amount if abs(amount) < 10**18 else None
    return None


def _parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{8}|\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def bronze_companies(archives):
    """Yield bronze company rows, up to and including the lineage columns."""
    for lineage, fields in loadable_records(archives, "empresas"):
        cnpj, name, legal_nature, role, capital, size, _ = (
            field and field.strip() for field in fields
        )
        yield cnpj, name, _parse_int(legal_nature), _parse_int(role), _parse_money(
            capital
        ), size, *lineage


def bronze_partners(archives):
    """Return deduplicated bronze partner rows, up to and including the lineage columns."""
    first_row_by_key = {}
    for lineage, fields in loadable_records(archives, "socios"):
        row = [
            field and "".join(char for char in field if " " <= char <= "~").strip()
            for field in fields
        ]
        row[5] = _parse_date(fields[5])
        first_row_by_key.setdefault((row[0], row[3]), (*row, *lineage))
    return list(first_row_by_key.values())
