"""Payment message schema and the column expressions of the routing rule.

Everything here is a Spark SQL expression, so it is evaluated inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wire keys of a payment message, in schema order.
PAYLOAD_KEYS = ("NM", "CDI", "AMT", "DAN", "DSN", "CAN", "CSN", "DT")

# Business name of each wire key, in output column order.
BUSINESS_NAMES = {
    "NM": "Name",
    "CDI": "Indicator",
    "AMT": "Amount",
    "DAN": "DebitAccountNumber",
    "DSN": "DebitSortCode",
    "CAN": "CreditAccountNumber",
    "CSN": "CreditSortCode",
    "DT": "DateTime",
}

PAYMENT_COLUMNS = tuple(BUSINESS_NAMES[k] for k in PAYLOAD_KEYS)
ROUTED_COLUMNS = PAYMENT_COLUMNS + ("Ledger",)

# The two ledgers: an odd deciding sort code goes to Sap, an even one to Unisys.
LEDGER_ODD = "Sap"
LEDGER_EVEN = "Unisys"
LEDGERS = (LEDGER_ODD, LEDGER_EVEN)

# Outcome of a record that cannot be routed, in the order they are checked.
REASON_MALFORMED = "malformed"
REASON_INCOMPLETE = "incomplete"
REASON_INVALID_SORT_CODE = "invalid_sort_code"

CORRUPT_FIELD = "_corrupt_record"
END_FIELD = "end of message"

# Spaces, an optional sign, one or more ASCII digits, spaces; \z is end of input.
SORT_CODE_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# Spaces, an optional minus sign, ASCII digits, spaces.
AMOUNT_PATTERN = r"^ *-?[0-9]+ *\z"


def payload_schema() -> T.StructType:
    """The fixed all-string payment schema; never inferred, never evolved."""
    return T.StructType([T.StructField(k, T.StringType(), True) for k in PAYLOAD_KEYS])


def parse_object(text: Column, kind: T.DataType) -> Column:
    """Parse text that should be one JSON object; ``single_object`` takes it out.

    A JSON parser stops after the first value, so the text is put into an array in
    front of an end mark. Whatever follows the object then spoils the array, adds
    to it, or hides the mark. (Only text made to close this array and open another
    could pass.)
    """
    schema = T.StructType([T.StructField("v", T.ArrayType(kind)), T.StructField(END_FIELD, T.IntegerType()),
                           T.StructField(CORRUPT_FIELD, T.StringType())])
    return F.from_json(F.concat(F.lit('{"v":['), text, F.lit(f'],"{END_FIELD}":1}}')), schema,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
                        "allowSingleQuotes": "true", "allowNonNumericNumbers": "false"})


def single_object(parsed: Column) -> Column:
    """The object that ``parse_object`` found, or null if the text isn't exactly one."""
    whole = parsed[CORRUPT_FIELD].isNull() & parsed[END_FIELD].isNotNull() & (F.size(parsed["v"]) == 1)
    return F.when(whole, F.get(parsed["v"], F.lit(0)))


def parse_payload(text: Column) -> Column:
    """Parse message text against the payment schema in PERMISSIVE mode.

    Key names match exactly; numbers, booleans and nested values become their
    JSON text; extra keys are ignored; single quotes are accepted.
    ``single_object`` gives the message, or null for text that is not one JSON
    object, which tells malformed messages from objects that merely lack keys.
    """
    return parse_object(text, payload_schema())


def sort_code_valid(code: Column) -> Column:
    """A sort code is valid when, trimmed of spaces, it is a signed ASCII integer."""
    return code.rlike(SORT_CODE_PATTERN)


def ledger_for(indicator: Column, debit_code: Column, credit_code: Column) -> Column:
    """Ledger of a payment whose two codes are valid.

    The credit code decides when the indicator is exactly ``Credit`` (case and
    spaces count); otherwise the debit code decides. Parity is the last digit,
    so codes of any length work without integer overflow.
    """
    deciding = F.when(indicator == F.lit("Credit"), credit_code).otherwise(debit_code)
    last_digit = F.substring(F.rtrim(deciding), -1, 1)
    return (F.when(last_digit.isin("0", "2", "4", "6", "8"), F.lit(LEDGER_EVEN))
            .otherwise(F.lit(LEDGER_ODD)))


def amount_minor_units(amount: Column) -> Column:
    """AMT as a whole number of minor units, or null when it is not plain digits.

    An optional minus sign and surrounding spaces are allowed; decimals,
    exponents, separators and a plus sign are not.
    """
    return F.when(amount.rlike(AMOUNT_PATTERN),
                  F.trim(amount).try_cast(T.DecimalType(38, 0)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parity_ledger_rule():
    """The built-in ledger rule as a plain Python function of (debit, credit, indicator).

    Meant as a row-by-row user rule. It returns None when either code is not
    a signed ASCII integer (after trimming spaces), so such payments are left
    unrouted rather than failing. Built inside a factory so the function is
    shipped to Python workers by value, without importing this package there.
    """
    import re

    # SORT_CODE_PATTERN in Python's dialect, where \Z is the end of input.
    valid = re.compile(r"^ *[+-]?[0-9]+ *\Z")
    even, odd = LEDGER_EVEN, LEDGER_ODD

    def rule(debit_code: str, credit_code: str, indicator: str) -> str | None:
        if not (valid.match(debit_code) and valid.match(credit_code)):
            return None
        code = credit_code if indicator == "Credit" else debit_code
        return even if int(code.strip(" ")[-1]) % 2 == 0 else odd

    return rule
