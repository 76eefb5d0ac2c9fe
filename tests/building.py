"""Builders for small test tables. All people, providers, drugs and claims are synthetic."""

import csv
import io
import itertools
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rxsieve.operators.models.inputs import MODEL_FEATURES
from rxsieve.operators.models.trees import Node
from rxsieve.sources.schemas import CLAIMS, TABLES
from rxsieve.sources.tables import create_literal_df

FIRST_DAY = date(2025, 1, 6)


def make_claim(claim_id, day=0, **overrides):
    """Build a default claim dated ``day`` days after ``FIRST_DAY`` (a Monday), with ``overrides`` applied."""
    return {
        "claim_id": claim_id,
        "service_date": FIRST_DAY + timedelta(day),
        "submit_hour": 10,
        "member_id": "M1",
        "prescriber_id": "D1",
        "pharmacy_id": "P1",
        "ndc": "N1",
        "drug_name": "Examplol 5 mg",
        "generic_name": "examplol",
        "therapeutic_class": "STATIN",
        "dea_schedule": "NONE",
        "quantity": 30,
        "days_supply": 30,
        "refill_number": 0,
        "ingredient_cost": 30.0,
        "dispensing_fee": 2.0,
        "copay": 5.0,
        "plan_paid": 27.0,
        "total_cost": 32.0,
        "diagnosis_code": "A1",
        "diagnosis_desc": "Made-up disorder",
        "prior_auth_flag": False,
        "claim_status": "paid",
        "is_brand": False,
        "mme_factor": 0.0,
        "is_anomaly": False,
        "anomaly_type": "none",
    } | overrides


def make_df(spark, table_name, rows):
    """Create a DataFrame from dict rows using the table's declared schema. Missing columns are null."""
    schema = TABLES[table_name]
    return create_literal_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_parquet_file(path, table_name, rows):
    """Write dict rows to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(data_dir, tables):
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_parquet_file(Path(data_dir, f"{name}.parquet"), name, rows)
    return str(data_dir)


def csv_line(row):
    """Serialize a claim as a CSV line in the feed's format."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row[name] for name in CLAIMS.names)
    return buffer.getvalue().removesuffix("\r\n")


def make_feed_row(line_id, raw_line):
    """Build a ``claim_feed`` row for a raw line."""
    received_at = datetime(2026, 1, 2, tzinfo=UTC)
    return {
        "line_id": line_id,
        "file_name": "a.csv",
        "received_at": received_at,
        "raw_line": raw_line,
    }


def make_random_trees(
    rng, features, tree_count, max_depth, first_id=0, stop_chance=0.15
):
    """Generate all nodes of random trees with a root cover of 256 rows. A feature may repeat along a path."""
    node_ids, nodes = itertools.count(first_id), []

    def build_subtree(tree_id, depth, cover):
        node = Node.leaf(next(node_ids), tree_id, depth, cover, rng.uniform(-1, 1))
        if depth < max_depth and cover > 1 and rng.random() >= stop_chance:
            left_cover = rng.randint(max(1, cover // 4), max(1, 3 * cover // 4))
            left_id = build_subtree(tree_id, depth + 1, left_cover)
            right_id = build_subtree(tree_id, depth + 1, cover - left_cover)
            node = node.split(
                rng.choice(features), rng.uniform(0, 1.5), left_id, right_id
            )
        nodes.append(node)
        return node.node_id

    for tree_id in range(first_id, first_id + tree_count):
        build_subtree(tree_id, 0, 256)
    return nodes


_CLASSES = ["STATIN", "OPIOID_ANALGESIC", "ONCOLOGY", "statin", "", None]
_STATES = ["AA", "AA", "BB", "aa", None]


def make_edge_case_claims(rng, count):
    """Generate claims with hot keys, same-day fills and invalid values. About a fifth duplicate a single claim."""

    def pick_skewed_key(prefix, cardinality):
        return (
            f"{prefix}0"
            if rng.random() < 0.4
            else f"{prefix}{rng.randrange(cardinality)}"
        )

    def make_random_claim(claim_id):
        cost = rng.choice([0.0, -4.5, 12.5, 12.5, 1234.56, rng.randrange(90_000) / 100])
        fee = rng.choice([0.0, 2.0, 15.0, 20.25])
        prescriber_id = pick_skewed_key("dr00", 14)
        is_anomaly = rng.random() < 0.15
        return make_claim(
            claim_id,
            rng.choice([rng.randrange(-20, 200), 30 * rng.randrange(5), 89, 90]),
            submit_hour=rng.choice([-1, 7, 8, 12, 18, 19, 99]),
            member_id=pick_skewed_key("M", 25),
            prescriber_id=prescriber_id,
            pharmacy_id=(
                f"PH{int(prescriber_id[4:]) % 4}"
                if rng.random() < 0.5
                else pick_skewed_key("PH", 14)
            ),
            ndc=pick_skewed_key("N", 9),
            drug_name=rng.choice(
                [None, "", "Émplol", *(f"Drug {n}" for n in range(12))]
            ),
            therapeutic_class=rng.choice([*_CLASSES, "STATIN", "STATIN"]),
            dea_schedule=rng.choice(["NONE", "NONE", "II", "none", None]),
            quantity=rng.choice([-30, 0, 1, 30, 90, 91, 400]),
            days_supply=rng.choice([-1, 0, 1, 7, 30, 30, 90, 999]),
            refill_number=rng.choice([-1, 0, 5, 6, 11]),
            ingredient_cost=cost,
            dispensing_fee=fee,
            total_cost=round(cost + fee + rng.choice([0, 0, 0.01, 0.02]), 2),
            copay=rng.choice([None, 0.0, 5.0]),
            diagnosis_code=rng.choice(["A1", "A1", "B2", "a1", "A1 ", None]),
            diagnosis_desc=rng.choice(
                [None, "", " padded ", 'a "b", c\\', "two\nlines", "𝄞 é"]
            ),
            prior_auth_flag=rng.choice([None, True, False]),
            claim_status=rng.choice(
                ["paid", "paid", "reversed", "rejected", "PAID", "paid "]
            ),
            is_brand=rng.random() < 0.3,
            mme_factor=rng.choice([0.0, 0.0, 0.15, 7.5, 90.0]),
            is_anomaly=is_anomaly,
            anomaly_type=rng.choice(
                [
                    "none",
                    None,
                    *(["upcoding", "doctor_shopping"] if is_anomaly else ["None"]),
                ]
            ),
        )

    claim_ids = [
        f"{rng.choice('CcÉ')}{number}"
        for number in rng.sample(range(10 * count), count)
    ]
    base_claim = make_claim(
        "",
        60,
        member_id="M0",
        prescriber_id="dr001",
        pharmacy_id="PH1",
        ndc="N0",
        dea_schedule="II",
    )
    return [
        (
            base_claim | {"claim_id": claim_id}
            if rng.random() < 0.2
            else make_random_claim(claim_id)
        )
        for claim_id in claim_ids
    ]


def _make_edge_case_master_tables(rng):
    names = ["Dr. Vek", "DR. ÉCLAIR", "Dr. O'Émile", "", None]
    conditions = [
        "pain",
        "pain, lipids",
        "lipids,lipids",
        "chronic pain",
        " lipids ,",
        "Pain",
        "",
        None,
    ]
    return {
        "pharmacies": [
            {
                "pharmacy_id": f"PH{n}",
                "npi": f"00{n}",
                "pharmacy_type": rng.choice(
                    ["retail", "retail", "retail", "Retail", "kiosk", None]
                ),
                "state": rng.choice(_STATES),
                "chain_name": rng.choice(["", None]),
            }
            for n in [*range(12), 99]
        ],
        "prescribers": [
            {
                "prescriber_id": f"dr00{n}",
                "full_name": rng.choice(names),
                "npi": rng.choice(["0042", None]),
                "specialty": rng.choice(
                    ["Family", "Family", "Pain", "Pain", "Unlisted", None]
                ),
                "state": rng.choice(_STATES),
            }
            for n in [*range(12), 99]
        ],
        "members": [
            {
                "member_id": f"M{n}",
                "age": rng.choice([None, -1, 0, 120, 121]),
                "state": rng.choice(_STATES),
                "plan_type": rng.choice(["FEP", "medicare", "Other", None]),
                "chronic_conditions": rng.choice(conditions),
            }
            for n in [*range(22), 99]
        ],
        "drug_reference": [
            {
                "ndc": f"N{n}",
                "drug_name": rng.choice(["Same name", None]),
                "therapeutic_class": rng.choice(_CLASSES),
                "gpi_code": ["G1", "G1", "G1", "G2", "G2", None, None, "G1", "G2"][
                    n % 9
                ],
                "is_brand": [True, False, False, True, False, True, False, None, True][
                    n % 9
                ],
                "awp": [2.5, 0.5, 0.5, None, 0.0, -1.0, 1.0, 0.1, 3.0][n % 9],
                "typical_quantity": rng.choice([None, 0, -30, 30, 30, 30]),
                "typical_days_supply": rng.choice([None, 0, 30]),
            }
            for n in [*range(8), 98]
        ],
        "class_diagnosis": [
            {"therapeutic_class": drug_class, "diagnosis_code": code}
            for drug_class, code in [
                ("STATIN", "A1"),
                ("STATIN", "A1"),
                ("ONCOLOGY", "B2"),
                ("ONCOLOGY", "A1"),
            ]
        ],
        "condition_class": [
            {"condition_name": condition, "therapeutic_class": drug_class}
            for condition, drug_class in [
                ("pain", "OPIOID_ANALGESIC"),
                ("lipids", "STATIN"),
                ("lipids", "STATIN"),
            ]
        ],
        "specialty_class": [
            {"specialty": specialty, "therapeutic_class": drug_class}
            for specialty, drug_class in [
                ("Family", None),
                ("Family", "STATIN"),
                *[("Pain", "OPIOID_ANALGESIC")] * 2,
            ]
        ],
    }


def _make_edge_case_archive(rng):
    history = [
        row
        | {
            "if_anomaly_score": rng.choice(
                [-1.0, 0.0, 0.2, 1.0, 1.2, rng.randrange(10_000) / 10_000]
            ),
            "if_prediction": rng.choice([-1, 0, 0, 1]),
            "xgb_probability": rng.choice(
                [0.0, 0.5, 1.0, 7.5 * row["is_anomaly"], rng.randrange(100) / 100]
            ),
            "rule_flags_count": rng.randrange(5),
        }
        for row in make_edge_case_claims(rng, 400)
    ]
    contributions = [
        {
            "claim_id": claim_id,
            "feature": feature,
            "raw_value": rng.choice([0.0, -0.04, 0.125, 0.5, 1.5, 2.5, 2.345, 1234.5]),
            "contribution": rng.choice(
                [0.0, 0.3, -0.3, 1.0, rng.randrange(-3000, 3000) / 1000]
            ),
            "base_value": rng.choice([-3.1875, -3.2]),
        }
        for claim_id in ["unknown", *(row["claim_id"] for row in history[:40])]
        for feature in rng.sample(MODEL_FEATURES, rng.choice([1, 4, 20, 36]))
    ]
    return {
        "claim_history": history,
        "contributions": contributions + rng.choices(contributions, k=100),
    }


def make_edge_case_tables(seed):
    """Generate all input tables with edge-case values that still satisfy their key and not-null constraints."""
    rng = random.Random(seed)
    claims = make_edge_case_claims(rng, 500)
    upserts = [
        row | {"claim_id": rng.choice([rng.choice(claims)["claim_id"], "new1", "new2"])}
        for row in claims[:40]
    ]
    lines = [csv_line(row) for row in [*upserts, *claims[40:45]]]
    # Deliberately corrupted lines.
    lines += [
        None,
        "",
        ",".join(CLAIMS.names),
        "claim_id,other",
        lines[0][:30],
        lines[1] + ",",
        lines[2] + '"',
    ]
    lines += [
        csv_line(make_claim("bad", quantity="1.0")),
        csv_line(make_claim("bad", ndc=None)),
    ]
    models = {
        "forest": make_random_trees(rng, MODEL_FEATURES, 6, 6, stop_chance=0.05),
        "boosted": make_random_trees(rng, MODEL_FEATURES, 8, 3, first_id=10_000),
    }
    return {
        "claims": claims,
        "claim_feed": [
            make_feed_row(line_id, line)
            for line_id, line in enumerate(rng.sample(lines, len(lines)))
        ],
        "model_nodes": [
            node._asdict() | {"model_name": name}
            for name, nodes in models.items()
            for node in nodes
        ],
        **_make_edge_case_master_tables(rng),
        **_make_edge_case_archive(rng),
    }
