"""Edge-case variants of the sample tables. All added rows, including malformed ones, are synthetic."""

import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NAN

SCALABLE_TABLES = (
    "loans",
    "predictions",
    "export_lines",
    "score_requests",
    "form_entries",
    "model_runs",
)
FIXED_SIZE_TABLES = (
    "endpoints",
    "model_trees",
    "run_models",
    "endpoint_models",
    "monitor_features",
    "policy_docs",
    "policy_keywords",
)

Tables = dict[str, pa.Table]

_EDGE_CASE_EXPORTS = {
    "only banner.csv": ["Extract"],
    "only header.csv": ["Extract", "loan_status,loan_amnt,int_rate,annual_inc,dti"],
    "zz+last.csv": [
        '"Extract',
        '"dti",id,loan_status,loan_amnt,int_rate,annual_inc,title,open_acc,extra',
        '1e1,100000000001,Default,+5.,n/a," 7","a ""b"", ç",2147483648,1',
        "",
        '.5,100000000001,Fully Paid,1d,9%,Infinity,"NA",3.0,2',
        "1,7,Default,1,1,1,,+4,-3",
        "1,8,Default,1,1,1,t,1,1,surplus",
        '1,9,Default,1,1,1,"cut off',
        "2,7",
        " ",
    ],
}

_EDGE_CASE_PAYLOADS = [
    {"data": {}},
    {"data": []},
    {"data": None},
    {"Data": {"dti": 1}},
    [{"data": {}}],
    {"data": {"dti": True}},
    {"data": {"dti": "NaN"}},
    {
        "data": {
            "dti": "\t12.5\n",
            "term": 60,
            "earliest_cr_line": "2011-02-30",
            "grade": " c ",
        }
    },
    {
        "data": {
            "annual_inc": -1,
            "total_acc": 0,
            "revol_util": 250,
            "purpose": "Small Business",
        }
    },
    {"data": {"other": {"dti": "x"}, "DTI": "x", "earliest_cr_line": "Feb-1999"}},
]

_EDGE_CASE_ATTRIBUTIONS = [
    [
        None,
        {"feature": None, "contribution": 1.0},
        {"feature": "dti", "contribution": NAN},
    ],
    [
        {"feature": "GRADE_C", "contribution": value}
        for value in (0.1, -0.1, 0.0, 0.1, 0.2, -0.1)
    ],
    [
        {"feature": "dti", "contribution": 0.0005},
        {"feature": "term_60", "contribution": -0.00004},
    ],
]


def read(input_dir: str) -> Tables:
    return {
        name: pq.read_table(Path(input_dir) / f"{name}.parquet")
        for name in (*SCALABLE_TABLES, *FIXED_SIZE_TABLES)
    }


def write(tables: Tables, output_dir: Path) -> str:
    """Write each table as a directory of up to three Parquet files."""
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        rows_per_file = table.num_rows // 3 + 1
        for offset in range(0, max(table.num_rows, 1), rows_per_file):
            pq.write_table(
                table.slice(offset, rows_per_file),
                output_dir / f"{name}.parquet" / f"{offset}.parquet",
            )
    return str(output_dir)


def make_skewed_variant(tables: Tables) -> Tables:
    """Return shuffled tables with boundary values and a duplicated row or hot key making up a third of the rows."""
    rows = {name: table.to_pylist() for name, table in tables.items()}
    loans, predictions, runs = rows["loans"], rows["predictions"], rows["model_runs"]

    base_loan = next(
        row for row in loans if row["loan_status"] == "Charged Off" and row["mort_acc"]
    )
    loan_overrides = [
        {"dti": NAN},
        {"dti": None},
        {"home_ownership": "rent", "purpose": "a.b `c`"},
        {"home_ownership": "Rent", "grade": "É", "issue_d": "2015"},
        {"int_rate": "\t7 %", "revol_util": "-3%", "term": None},
        {"title": 'a\r\nb\rc"\\",\n', "emp_title": " #", "description": "None"},
    ]
    loans += [base_loan | override for override in loan_overrides] + [base_loan] * (
        len(loans) // 2
    )

    midnight = datetime(2019, 1, 8, tzinfo=UTC)
    prediction_overrides = [
        *(
            {"default_probability": p}
            for p in (0.0, 0.15, 0.35, 0.375, 0.5, 0.1235, 1.0, NAN)
        ),
        *({"attributions": entries} for entries in _EDGE_CASE_ATTRIBUTIONS),
        {
            "dti": 20.0,
            "revol_util": 30.0,
            "loan_amnt": 25000.0,
            "annual_inc": 50000.0,
            "int_rate": 26.0,
        },
        {
            "dti": 43.0,
            "revol_util": 80.0,
            "loan_amnt": 10000.0,
            "fico_range_low": 500.0,
            "pub_rec": NAN,
        },
        {
            "endpoint_id": -1,
            "scored_at": midnight,
            "dti": None,
            "loan_status": "Default",
        },
    ]
    predictions += [
        predictions[0]
        | {"prediction_id": -index, "default_probability": 0.2}
        | override
        for index, override in enumerate(prediction_overrides, start=1)
    ]
    predictions += [predictions[1]] * (len(predictions) // 2)

    base_request = rows["score_requests"][0]
    rows["score_requests"] += [base_request] * 100 + [
        base_request | {"request_id": -index, "payload": json.dumps(payload)}
        for index, payload in enumerate(_EDGE_CASE_PAYLOADS, start=1)
    ]
    rows["export_lines"] += [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in _EDGE_CASE_EXPORTS.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rows["form_entries"][0] |= {
        "open_acc": -2.7,
        "total_acc": 0.9,
        "annual_inc": NAN,
        "purpose": " ",
    }
    for run in runs[::3]:
        run["experiment_id"] = runs[0]["experiment_id"]
    rows["policy_keywords"].append({"keyword": "term", "file_name": "general.txt"})

    for table_rows in rows.values():
        random.Random(7).shuffle(table_rows)
    return {
        name: pa.Table.from_pylist(rows[name], table.schema)
        for name, table in tables.items()
    }


def make_sparse_variant(tables: Tables) -> Tables:
    """Return tables with loans altered so that cleaning drops different columns and retains one it normally drops."""
    loans = tables["loans"].to_pylist()
    for index, loan in enumerate(loans):
        loan |= {"open_rv_12m": index % 4, "open_acc": 5}
        if index % 2:
            loan |= {
                "annual_inc": NAN,
                "revol_util": "n/a",
                "pub_rec": None,
                "grade": None,
            }
    return tables | {"loans": pa.Table.from_pylist(loans, tables["loans"].schema)}


def empty(tables: Tables) -> Tables:
    return tables | {name: tables[name].slice(0, 0) for name in SCALABLE_TABLES}
