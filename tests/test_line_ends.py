"""CSV deliveries with uniform and mixed line endings. All file contents are synthetic."""

import csv
import gzip
import io
from collections import Counter
from itertools import cycle

import pytest

from stakeline.operators.holdings import clean_holdings
from stakeline.sources import readers, schemas
from tests.support import collect_rows
from tests.test_sources import columns

LF, CRLF = "\n", "\r\n"
# Each value is (header line ending, record line endings to cycle through).
UNIFORM_LINE_ENDINGS = {"lf": (LF, [LF]), "crlf": (CRLF, [CRLF])}
MIXED_LINE_ENDINGS = {
    "lf over crlf": (LF, [CRLF]),
    "crlf over lf": (CRLF, [LF]),
    "in turn, with blank lines": (LF, [CRLF, LF, CRLF + CRLF, LF + LF, CRLF]),
}
TEXTS = [
    "5",
    None,
    " padded ",
    "A\r\nB",
    "A;B\nC",
    "A;B\r\n",
    "A\n",
    "A\rB",
    'A "B"',
    "Ø",
]

READERS = {
    "holdings": (
        lambda spark, path: readers.read_holdings_csv(spark, {2024: path}).drop(
            "income_year"
        ),
        schemas.HOLDINGS_DELIVERY,
        {"delimiter": ";", "encoding": "utf-8-sig", "suffix": ".csv"},
    ),
    "establishments": (
        readers.read_establishment_dump,
        schemas.ESTABLISHMENT_DUMP,
        {"delimiter": ",", "encoding": "utf-8", "suffix": ".csv.gz"},
    ),
    "aid": (
        readers.read_aid_export,
        schemas.AID_AWARDS,
        {"delimiter": ";", "encoding": "utf-16", "suffix": ".csv"},
    ),
}


def write(path, header, rows, line_endings, encoding="utf-8", suffix=".csv", **dialect):
    def format_record(fields):
        csv.writer(buffer := io.StringIO(), **dialect).writerow(fields)
        return buffer.getvalue().removesuffix(CRLF)

    records = [
        format_record(row) + ending for row, ending in zip(rows, cycle(line_endings[1]))
    ]
    content = "".join([format_record(header), line_endings[0], *records]).encode(
        encoding
    )
    path.with_suffix(suffix).write_bytes(
        gzip.compress(content) if "gz" in suffix else content
    )


@pytest.mark.parametrize("register", READERS)
def test_files_with_different_line_endings_load_together(spark, tmp_path, register):
    read, schema, dialect = READERS[register]
    header, expected = columns(schema), []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        for name, line_endings in (UNIFORM_LINE_ENDINGS | MIXED_LINE_ENDINGS).items():
            rows = [
                (1, name, *[a] * (len(header) - 3), b) for a in TEXTS for b in TEXTS
            ]
            write(
                tmp_path / f"{name} {quoting}",
                header,
                rows,
                line_endings,
                quoting=quoting,
                **dialect,
            )
            expected += rows
    for name, line_endings in UNIFORM_LINE_ENDINGS.items():
        rows = [
            (1, *[name] * (len(header) - 2), last_field)
            for last_field in ("A\r", "A", "A\r\nB", None)
        ]
        write(
            tmp_path / f"{name} with a quoted return",
            header,
            rows,
            line_endings,
            **dialect,
        )
        expected += rows
    actual = read(spark, str(tmp_path)).collect()
    assert Counter(row[1:] for row in actual) == Counter(row[1:] for row in expected)


@pytest.mark.parametrize("line_breaks", [True, False])
def test_shares_parse_without_nulls_with_norwegian_column_names(
    spark, tmp_path, line_breaks
):
    field_names = schemas.NORWEGIAN_FIELD_NAMES["holdings.csv"]
    endings_by_file = (
        UNIFORM_LINE_ENDINGS
        | MIXED_LINE_ENDINGS
        | {"unended": (CRLF, [CRLF, CRLF, ""])}
    )
    for name, line_endings in endings_by_file.items():
        rows = [(name, "1970", "KARI", "NO", shares) for shares in (1, 2, 3)]
        write(tmp_path / name, field_names.values(), rows, line_endings, delimiter=";")
    holdings_df = readers.read_holdings_csv(
        spark, {2024: str(tmp_path)}, field_names, line_breaks
    )
    assert collect_rows(clean_holdings(holdings_df), "company_id", "shares") == [
        (name, shares) for name in sorted(endings_by_file) for shares in (1, 2, 3)
    ]


def test_header_mismatch_in_one_file_fails_entire_read(spark, tmp_path):
    header = columns(schemas.HOLDINGS_DELIVERY)
    write(
        tmp_path / "good", header, [header], UNIFORM_LINE_ENDINGS["lf"], delimiter=";"
    )
    write(
        tmp_path / "bad",
        header[::-1],
        [header],
        MIXED_LINE_ENDINGS["crlf over lf"],
        delimiter=";",
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|header does not conform"):
        readers.read_holdings_csv(spark, {2024: str(tmp_path)}).collect()
