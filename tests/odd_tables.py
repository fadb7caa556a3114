"""Small lending tables covering edge cases. All applicants, requests and malformed lines are synthetic test data."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.queries.features_sql import FEATURES
from riskframe.schema import APPLICATION_COLUMNS

FIRST_ID = 5_000_000_000
N_APPLICATIONS = 150
VALID_REQUEST = {
    "amt_credit": 500,
    "amt_annuity": 50,
    "amt_income_total": 1000,
    "age_years": 40,
}

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_EDUCATION = [
    "Higher education",
    "Incomplete higher",
    "Secondary / secondary special",
    "higher education ",
    None,
]


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return rng.choices([value, None, math.nan, 0.0, -value], [16, 1, 1, 1, 1])[0]


def _random_applicant_id(rng: random.Random) -> int:
    """Return a skewed join key: one id gets a third of the history rows, and some ids match no application."""
    return (
        FIRST_ID
        if rng.random() < 1 / 3
        else FIRST_ID + 7 * rng.randrange(20, N_APPLICATIONS + 20)
    )


def make_application(rng: random.Random, index: int) -> dict:
    credit_score = rng.random()
    return {
        "sk_id_curr": FIRST_ID + 7 * index,
        "target": int(rng.random() > 0.4 + credit_score),
        "name_contract_type": rng.choice(
            ["Cash loans", "Cash loans", "Revolving loans", "cash loans", None]
        ),
        "code_gender": rng.choice(["M", "F", "m", " M", None]),
        "cnt_children": rng.choice([0, 1, None]),
        **{
            f"amt_{name}": _maybe_corrupt(rng, rng.randrange(1, 40) * 250.0)
            for name in ("income_total", "credit", "annuity")
        },
        "amt_goods_price": rng.choice(
            [0.0, None, 900.0, 1e9, 450.5, 1200.0, 30.0, 75.0]
        ),
        "name_education_type": rng.choice(_EDUCATION),
        "region_population_relative": _maybe_corrupt(rng, rng.random() / 10),
        "days_birth": rng.choice([None, -6570, *[-rng.randrange(7000, 25000)] * 10]),
        "days_employed": rng.choice(
            [365243, 0, None, -rng.randrange(5000), -rng.randrange(500)]
        ),
        "flag_mobil": 1,
        "flag_work_phone": rng.choice([0, 1, None]),
        "region_rating_client": rng.choice([1, 2, 3, None]),
        "organization_type": rng.choice(
            ['Bolt, "Nut" & Co', "two\nlines", "N/A", "", "back\\slash", "Größe", None]
        ),
        "ext_source_1": rng.choices(
            [None, math.nan, math.inf, rng.random()], [4, 2, 1, 8]
        )[0],
        "ext_source_2": credit_score,
        "ext_source_3": rng.choice([None, 0.5, 0.5, round(credit_score, 1)]),
        "flag_document_3": rng.randrange(2),
        "flag_document_6": None,
    }


def _make_bureau_record(rng: random.Random, index: int) -> dict:
    return {
        "sk_id_curr": _random_applicant_id(rng),
        "sk_id_bureau": index // 2,
        "credit_active": rng.choice(["Active", "Closed", "active", "Active ", None]),
        **{
            f"amt_credit_sum{suffix}": _maybe_corrupt(rng, rng.randrange(4) * 125.0)
            for suffix in ("", "_debt", "_overdue")
        },
    }


def _make_previous_loan(rng: random.Random, index: int) -> dict:
    status = rng.choice(["Approved", "Refused", "Canceled", "APPROVED", None])
    return {
        "sk_id_prev": index // 2,
        "sk_id_curr": _random_applicant_id(rng),
        "name_contract_status": status,
    }


def _make_payment(rng: random.Random, index: int) -> dict:
    due_day = -30.0 * rng.randrange(1, 9)
    return {
        "sk_id_curr": _random_applicant_id(rng),
        "sk_id_prev": index // 9,
        "num_instalment_number": index % 9 + 1,
        "days_instalment": _maybe_corrupt(rng, due_day),
        "days_entry_payment": _maybe_corrupt(rng, due_day + rng.randrange(-9, 5)),
        "amt_instalment": 100.0,
        "amt_payment": _maybe_corrupt(rng, 100.0),
    }


def _format_csv_field(value: object) -> str:
    text = "NA" if value is None else str(value).replace("\n", " ")
    return '"' + text.replace('"', '""') + '"' if '"' in text else text


def _make_csv_lines(rng: random.Random) -> list[dict]:
    columns = list(APPLICATION_COLUMNS)
    headers = {
        "a.csv": columns,
        "b.csv": [name.upper() for name in reversed(columns)],
        "c.csv": [*columns[:9], "branch"],
    }
    rows = [{"file_name": "d.csv", "line_no": 1, "line_text": "sk_id_curr,target"}]
    for file_name, header in headers.items():
        records = [
            make_application(rng, rng.randrange(N_APPLICATIONS - 8, N_APPLICATIONS + 8))
            for _ in range(12)
        ]
        valid = [
            ",".join(
                _format_csv_field(record.get(name.lower(), "north")) for name in header
            )
            for record in records
        ]
        malformed = [
            "",
            valid[0] + ",surplus",
            valid[1][:12],
            '"open,' + valid[2],
            valid[3].replace("1", "one"),
            ",,,",
        ]
        lines = enumerate([",".join(header), *valid, *malformed, valid[0]], start=1)
        rows += [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for line_no, text in lines
        ]
    return rows


def request_body(rng: random.Random) -> str | None:
    fields = {
        **{
            name: rng.randrange(1, 40) * 250
            for name in ("amt_credit", "amt_annuity", "amt_income_total")
        },
        "age_years": rng.randrange(18, 70),
    }
    optional_fields = {
        "amt_goods_price": rng.choice([0, 0.5, "900", 1200.0]),
        "years_employed": rng.choice([0, -1, 2.5, 8]),
        "ext_source_2": rng.choice([None, 0, round(rng.random(), 3)]),
        "ext_source_3": round(rng.random(), 1),
        "is_male": rng.choice([0, 1, True, 1.0]),
        "education_encoded": rng.randrange(4),
        "install_late_count": rng.randrange(3),
        "channel": "app",
        "basket": {"items": [1, {"amt_credit": 0}]},
        "FLAG_MOBIL": rng.choice([0, 1, "yes"]),
        "flag_mobil": 1,
        "AMT_CREDIT": 9000,
        "Prev_Refused": " 2 ",
        "credit_income_ratio": 77,
    }
    fields |= {
        name: value for name, value in optional_fields.items() if rng.random() < 0.6
    }
    body = json.dumps(fields, indent=rng.choice([None, None, 1]))
    invalid_bodies = [
        None,
        "",
        body[:-1],
        f"[{body}]",
        "{}",
        json.dumps(fields | {"is_male": 0.5, "amt_credit": None}),
    ]
    return rng.choice(invalid_bodies) if rng.random() < 0.1 else body


def _make_requests(rng: random.Random) -> list[dict]:
    """Generate two full weeks of requests and a partial third, with duplicates; one request is redelivered 100 times."""
    rows = [
        {
            "request_id": 2**60 + i,
            "requested_at": datetime(2025, 2, 10)
            + timedelta(hours=rng.randrange(15 * 24)),
            "request_body": request_body(rng),
        }
        for i in range(600)
    ]
    return [*rows, *rng.sample(rows, 20), *[rows[3]] * 100]


def random_tree(
    rng: random.Random, tree_no: int, features: list[str], max_depth: int
) -> list[dict]:
    """Return the nodes of a random unbalanced tree, which may split on the same feature more than once."""
    nodes: list[dict] = []

    def build_subtree(remaining_depth: int) -> dict:
        node = {
            "tree_no": tree_no,
            "node_no": len(nodes),
            "left_no": -1,
            "right_no": -1,
            "split_feature": "",
        }
        node |= {
            "split_value": 0.0,
            "missing_left": False,
            "leaf_value": 0.0,
            "cover": rng.randrange(1, 50),
        }
        nodes.append(node)
        if not remaining_depth or (remaining_depth < max_depth and rng.random() < 0.2):
            node["leaf_value"] = rng.randrange(-1024, 1024) / 1024
            return node
        left = build_subtree(remaining_depth - 1)
        right = build_subtree(remaining_depth - 1)
        node |= {
            "left_no": left["node_no"],
            "right_no": right["node_no"],
            "cover": left["cover"] + right["cover"],
        }
        node |= {
            "split_feature": rng.choice(features),
            "split_value": rng.choice([0.0, 0.5, 0.5, 1.0]),
        }
        node["missing_left"] = rng.random() < 0.5
        return node

    build_subtree(max_depth)
    return nodes


def _make_models(rng: random.Random) -> tuple[list[dict], list[dict]]:
    features_by_model = {"live": FEATURES, "retired": FEATURES[:3:-1]}
    calibration = {
        "knot_scores": [0.05, 0.2, 0.4, 0.9],
        "knot_probabilities": [0.01, 0.25, 0.25, 0.8],
    }
    models = [
        {
            "model_name": name,
            "feature_names": features,
            "base_margin": -0.5,
            **calibration,
            "threshold": 0.24,
        }
        for name, features in features_by_model.items()
    ]
    nodes = [
        {"model_name": name, **node}
        for name, features in features_by_model.items()
        for tree_no, depth in enumerate([3, 3, 0, 2, 3, 3])
        for node in random_tree(rng, tree_no, features, depth)
    ]
    return models, nodes


def write(output_dir: Path, empty: bool = False) -> str:
    rng = random.Random(7)
    models, nodes = _make_models(rng)
    rows_by_table = {
        "application_train": [make_application(rng, i) for i in range(N_APPLICATIONS)],
        "bureau": [_make_bureau_record(rng, i) for i in range(300)],
        "bureau_balance": [
            {"sk_id_bureau": i // 3, "balance_status": rng.choice("0X")}
            for i in range(30)
        ],
        "previous_application": [_make_previous_loan(rng, i) for i in range(300)],
        "pos_cash_balance": [_make_previous_loan(rng, i) for i in range(40)],
        "credit_card_balance": [_make_previous_loan(rng, i) for i in range(3)] * 2,
        "installments_payments": [_make_payment(rng, i) for i in range(450)] * 2,
        "application_csv_lines": _make_csv_lines(rng),
        "score_requests": _make_requests(rng),
        "model_bundles": models,
        "model_nodes": nodes,
    }
    schemas = {
        "application_train": pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in APPLICATION_COLUMNS.items()}
        )
    }
    for name, rows in rows_by_table.items():
        table = pa.Table.from_pylist(rng.sample(rows, len(rows)), schemas.get(name))
        pq.write_table(
            table[:0] if empty and not name.startswith("model_") else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
