"""A small edge-case dataset. All values, including the malformed ones, are synthetic.

The data is skewed: one ID, one text and one company each account for about a third of the rows.
"""

import csv
import io
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa

from plaintscope import domain
from tests.helpers import make_complaint_table, make_update_table, write_tables

BUREAUS = {
    "ALPHA FILES, INC.": "Alpha",
    "Beta Records": "Beta",
    'GAMMA "G" DATA': "Gamma",
}
STOP_WORDS = ("and", "my", "the")

_IDS = [
    None,
    "",
    "abc",
    "12.5",
    " 12 ",
    "0012",
    "12.0",
    "1.2e1",
    "-3",
    "9" * 20,
    "\t12",
    str(2**40),
]
_DATES = [
    None,
    "",
    "unknown",
    "12:30",
    "03/05/2024",
    "2024-02-30",
    "2024-03-05 ",
    "2024",
    "20240305",
    "1500-01-01",
    "2024-12-31T23:30:00-05:00",
    "2026-01-01T01:15+05:30",
    "2024-03-10 02:30:00",
    "2023-06-01T10:00:00.1234567Z",
]
_TEXTS = [
    None,
    "",
    " \t\u00a0\u3000\x1f",
    "XXXX XX/XX/XXXX",
    "\u200b",
    "账单不对",
    "N/A",
    'Paid {$9.50} to XXXX,\n"twice"',
    "paid {$1,\n200.00} to xx twice",
    "Café \u212aelvin x1x {$5",
]
_PRODUCTS = [
    None,
    "mortgage",
    "Student loan",
    *[rule.product for rule in domain.PRODUCT_RULES] * 2,
]
_COMPANY_VALUES = [
    None,
    "",
    " Beta Records",
    "beta records",
    "Émile & Co",
    "<<MISSING>>",
    *BUREAUS,
]
_RESPONSES = [None, "", "closed", "(missing)", "(unlisted)", *domain.LISTED_RESPONSES]
_WORDS = "the my and a late fee loan card report debt wrong paid never bank called account escrow".split()


def generate_record(rng: random.Random) -> dict:
    """Generate one raw complaint record."""

    def sample_skewed(hot_value, edge_cases: list, typical_value):
        return rng.choice(
            [
                hot_value,
                hot_value,
                rng.choice(edge_cases),
                typical_value,
                typical_value,
                typical_value,
            ]
        )

    valid_date = (
        f"{rng.randint(2011, 2026)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    )
    return {
        "complaint_id": sample_skewed("7", _IDS, str(rng.randint(100, 700))),
        "date_received": sample_skewed("2025-06-01", _DATES, valid_date),
        "date_sent": rng.choice([valid_date, *_DATES]),
        "product": rng.choice(_PRODUCTS),
        "sub_product": rng.choice(
            [None, "Gift card", "gift card", "General", "General"]
        ),
        "issue": rng.choice([None, "Wrong entry", "Fees, charges"]),
        "narrative": sample_skewed(
            "Fix my report NOW, XXXX!",
            _TEXTS,
            " ".join(rng.choices(_WORDS, k=rng.randint(1, 9))),
        ),
        "company": sample_skewed(
            "ALPHA FILES, INC.", _COMPANY_VALUES, f"Firm {rng.randint(1, 25)}"
        ),
        "response": rng.choice(_RESPONSES),
        "timely": rng.choice([None, "Yes", "Yes", "No", "yes"]),
        "zip_code": rng.choice([None, "02301", "023XX", "C:\\"]),
    }


def csv_text(rng: random.Random, num_records: int) -> str:
    """Generate the contents of a CSV file with a random layout and randomly malformed rows."""
    columns = [column for column in domain.EXPORT_COLUMNS if rng.random() > 0.05] + [
        "extra"
    ] * rng.randint(0, 1)
    if rng.random() < 0.5:
        columns = list(domain.EXPORT_COLUMNS)
    rng.shuffle(columns)
    format_header = rng.choice(
        [
            str,
            str.upper,
            lambda header: header.lower().replace(" ", "_").replace("-", "_"),
        ]
    )
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "\ufeff"]) + rng.choice(["", "", line_end]))
    writer.writerow(
        format_header(domain.EXPORT_HEADERS.get(column, "Batch,\nmark"))
        for column in columns
    )
    for _ in range(num_records):
        record = generate_record(rng)
        fields = [
            record.get(column) or rng.choice(["", "", *domain.MISSING_MARKERS])
            for column in columns
        ]
        writer.writerow(
            rng.choice(
                [fields] * 12
                + [fields[:-1], fields[:3], [*fields, ""], [*fields, "a", "b"]]
            )
        )
        buffer.write(rng.choice([""] * 9 + [line_end]))
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def generate_csv_texts() -> dict[int, str]:
    """Generate CSV contents by file number, including an empty file, a blank one and two without a Product column."""
    rng = random.Random(3)
    texts = [csv_text(rng, num_records) for num_records in (0, 1, 150, *[25] * 10)]
    return dict(
        enumerate(
            [*texts, "", "\r\n\r\n", "Issue,Company\nFees,Firm 1\n", "Products\n"], 1
        )
    )


def build_lookup_tables() -> dict[str, pa.Table]:
    return {
        "product_rules": pa.Table.from_pylist(
            [rule._asdict() for rule in domain.PRODUCT_RULES]
        ),
        "response_codes": pa.Table.from_pylist(
            [code._asdict() for code in domain.RESPONSE_CODES]
        ),
        "bureaus": pa.table(
            {"company": list(BUREAUS), "bureau": list(BUREAUS.values())}
        ),
        "stop_words": pa.table({"word": STOP_WORDS}),
    }


def build_data_tables() -> dict[str, pa.Table]:
    rng = random.Random(1)
    updates = [
        {
            "update_no": update_no,
            "published_at": datetime(2026, 11, rng.randint(1, 5), 1, 30),
            **generate_record(rng),
        }
        for update_no in range(1, 200)
    ]
    updates += rng.sample(updates, 40)
    rng.shuffle(updates)
    predictions = [
        {
            "text_no": text_no,
            "model_name": rng.choice(["logistic", "linear_svm", "Logistic"]),
            "actual": rng.choice([*domain.CATEGORIES[:3], "Student loan"]),
            "predicted": rng.choice([*domain.CATEGORIES, None, "other"]),
            "filings": rng.choice([1, 1, 1, 0, -2, 5_000]),
            "in_balanced": rng.random() < 0.2,
        }
        for text_no in range(200)
    ]
    files = generate_csv_texts()
    return {
        "complaints": make_complaint_table(generate_record(rng) for _ in range(900)),
        "complaint_updates": make_update_table(updates),
        "export_files": pa.table(
            {"file_no": list(files), "csv_text": list(files.values())}
        ),
        "holdout_log": pa.Table.from_pylist(predictions),
    }


def write_dataset(folder: Path) -> str:
    return write_tables(folder, **build_data_tables(), **build_lookup_tables())
