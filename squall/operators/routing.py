"""Parse, validate and route payment messages.

One parse per record: the parsed struct is materialised by a single-row
``inline`` generator, which Catalyst cannot push filters through. Without that
barrier the completeness filter would be pushed below the projection and
re-run ``from_json`` once per referenced field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.payments import (BUSINESS_NAMES, LEDGER_EVEN, LEDGER_ODD,
                                       PAYLOAD_KEYS, REASON_INCOMPLETE,
                                       REASON_INVALID_SORT_CODE, REASON_MALFORMED,
                                       ROUTED_COLUMNS, ledger_for, parse_payload,
                                       single_object, sort_code_valid)

__all__ = ["decode_payload", "classify_messages", "classify_envelopes", "routed_payments",
           "route_envelopes", "route_text",
           "ROUTED_COLUMNS", "LEDGER_EVEN", "LEDGER_ODD"]


def decode_payload(df: DataFrame, keep: Sequence[str] = ("partition", "offset"),
                   value_col: str = "value", out_col: str = "payload") -> DataFrame:
    """Decode the binary message value as UTF-8 text and drop the rest of the envelope.

    Invalid byte sequences are replaced by U+FFFD; a null value stays null.
    """
    return df.select(*keep, F.make_valid_utf8(F.col(value_col).cast("string")).alias(out_col))


def _outcome(msg: Column) -> tuple[Column, Column]:
    fields = [msg[k] for k in PAYLOAD_KEYS]
    incomplete = F.lit(False)
    for f in fields:
        incomplete = incomplete | f.isNull()
    reason = (F.when(msg.isNull(), F.lit(REASON_MALFORMED))
              .when(incomplete, F.lit(REASON_INCOMPLETE))
              .when(~(sort_code_valid(msg["DSN"]) & sort_code_valid(msg["CSN"])),
                    F.lit(REASON_INVALID_SORT_CODE)))
    ledger = F.when(reason.isNull(), ledger_for(msg["CDI"], msg["DSN"], msg["CSN"]))
    return reason, ledger


def classify_messages(df: DataFrame, text_col: str = "payload") -> DataFrame:
    """Add the payment fields (business names), ``reason`` and ``Ledger`` to each record.

    ``reason`` is null for a routable record, else the first failed check:
    ``malformed`` (null, blank or unparsable text, or not one JSON object),
    ``incomplete`` (a key missing or JSON null; empty text counts as present),
    ``invalid_sort_code`` (either code not a signed integer after trimming
    spaces). ``Ledger`` is set exactly when ``reason`` is null. Every input
    row yields one output row, so repeated records stay repeated.
    """
    others = list(df.columns)
    parsed = df.select(*others, F.inline(F.array(F.struct(parse_payload(F.col(text_col)).alias("_msg")))))
    msg = single_object(F.col("_msg"))
    reason, ledger = _outcome(msg)
    return parsed.select(*others, *[msg[k].alias(BUSINESS_NAMES[k]) for k in PAYLOAD_KEYS],
                         reason.alias("reason"), ledger.alias("Ledger"))


def classify_envelopes(envelopes: DataFrame,
                       keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """``classify_messages`` over Kafka envelope rows, keeping ``keep`` columns."""
    return classify_messages(decode_payload(envelopes, keep=keep))


def routed_payments(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Routed rows of a classified frame: ``keep`` columns, then the nine payment columns."""
    return classified.where(F.col("reason").isNull()).select(*keep, *ROUTED_COLUMNS)


def route_envelopes(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Routed payments of Kafka envelope rows (batch or stream)."""
    return routed_payments(classify_envelopes(envelopes, keep=tuple(keep)), keep=keep)


def route_text(df: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Routed payments of rows holding message text (landing-file lines)."""
    src = df.select(*keep, F.col(text_col).alias("payload"))
    return routed_payments(classify_messages(src), keep=keep)


def classify_with_user_rule(classified: DataFrame, rule,
                            columns: Sequence[str] = ("DebitSortCode", "CreditSortCode", "Indicator"),
                            on_error: str = "reject") -> DataFrame:
    """Replace ``Ledger`` and ``reason`` by what a user's Python function gives for ``columns``.

    The rule sees every complete message (all eight fields present), row by
    row. Where it returns None, ``reason`` is ``rule_declined``; where it
    raises, ``rule_failed`` followed by the error, so no payment is lost.
    With ``on_error="raise"`` an error stops the query instead. It runs as an
    Arrow-batched Python UDF; the built-in rule (``classify_messages``) stays
    entirely in the JVM.
    """
    if on_error not in ("reject", "raise"):
        raise ValueError("on_error must be 'reject' or 'raise'")

    def judged(complete, *args):
        if not complete:
            return None
        try:
            ledger = rule(*args)
        except Exception as error:
            if on_error == "raise":
                raise
            return None, f"rule_failed: {type(error).__name__}: {error}"
        return ledger, None if ledger is not None else "rule_declined"

    outcome = F.udf(judged, "Ledger string, reason string", useArrow=True)
    complete = F.col("reason").isNull() | (F.col("reason") == F.lit(REASON_INVALID_SORT_CODE))
    others = [c for c in classified.columns if c not in ("reason", "Ledger")]
    ruled = classified.withColumn("_ruled", outcome(complete, *[F.col(c) for c in columns]))
    return ruled.select(*others, F.when(complete, F.col("_ruled.reason")).otherwise(F.col("reason")).alias("reason"),
                        F.col("_ruled.Ledger").alias("Ledger"))


def route_with_user_rule(classified: DataFrame, rule,
                         columns: Sequence[str] = ("DebitSortCode", "CreditSortCode", "Indicator"),
                         keep: Sequence[str] = (), on_error: str = "reject") -> DataFrame:
    """Payments to which a user's rule gives a Ledger; ``classify_with_user_rule`` also has the others."""
    return routed_payments(classify_with_user_rule(classified, rule, columns, on_error), keep=keep)
