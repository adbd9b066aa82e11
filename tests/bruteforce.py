"""Plain-Python statements of the payment rules, used as independent oracles."""

from __future__ import annotations

import ast
import json
import re

import duckdb

KEYS = ("NM", "CDI", "AMT", "DAN", "DSN", "CAN", "CSN", "DT")
NAMES = ("Name", "Indicator", "Amount", "DebitAccountNumber", "DebitSortCode",
         "CreditAccountNumber", "CreditSortCode", "DateTime")
VALID = re.compile(r"^ *[+-]?[0-9]+ *\Z")
AMOUNT = re.compile(r"^ *-?[0-9]+ *\Z")


def parse_object(text: str):
    """One JSON object (single quotes allowed) or None."""
    try:
        obj = json.loads(text)
    except ValueError:
        try:
            obj = ast.literal_eval(text.strip())
        except (ValueError, SyntaxError, MemoryError, RecursionError):
            return None
    return obj if isinstance(obj, dict) else None


def classify_text(text):
    """(reason, fields, ledger) for one message text."""
    if text is None:
        return "malformed", None, None
    obj = parse_object(text)
    if obj is None:
        return "malformed", None, None
    fields = {}
    for k, name in zip(KEYS, NAMES):
        v = obj.get(k)
        if v is None:
            return "incomplete", None, None
        fields[name] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    if not (VALID.match(fields["DebitSortCode"]) and VALID.match(fields["CreditSortCode"])):
        return "invalid_sort_code", fields, None
    code = fields["CreditSortCode"] if fields["Indicator"] == "Credit" else fields["DebitSortCode"]
    ledger = "Unisys" if int(code.strip(" ")[-1]) % 2 == 0 else "Sap"
    return None, fields, ledger


def amount(text: str):
    return int(text.strip(" ")) if AMOUNT.match(text) else None


def messages(data_dir: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"SELECT key, value, \"partition\", \"offset\", \"timestamp\" "
        f"FROM read_parquet('{data_dir}/payment_messages.parquet')").fetchall()
    out = []
    for key, value, p, o, ts in rows:
        text = None if value is None else bytes(value).decode("utf-8", "replace")
        reason, fields, ledger = classify_text(text)
        out.append({"key": None if key is None else bytes(key), "value": value if value is None else bytes(value),
                    "partition": p, "offset": o, "timestamp": ts.replace(tzinfo=None),
                    "payload": text, "reason": reason, "fields": fields, "Ledger": ledger})
    return out


def routed(data_dir: str) -> list[dict]:
    return [dict(m["fields"], Ledger=m["Ledger"], partition=m["partition"], offset=m["offset"],
                 timestamp=m["timestamp"]) for m in messages(data_dir) if m["reason"] is None]
