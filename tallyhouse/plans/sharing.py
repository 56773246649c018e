"""Share the ledger externally, with households and banks pseudonymised and account numbers masked.

The result is pseudonymous, not anonymous. Dates, amounts and words in descriptions are unchanged.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    sha2,
    split,
    translate,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from tallyhouse.errors import InvalidDataError
from tallyhouse.operators.frames import with_columns_no_pushdown
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_with_schema

SHARED_LEDGER = "shared_ledger"

# Numbers with at least this many digits may be external accounts, so mask them even if unknown.
MIN_SUSPECT_DIGITS = 6

# Digit groups separated by single hyphens. Possessive, to avoid a stack overflow on long matches.
_NUMBER_PATTERN = "[0-9]++(?:-[0-9]++)*+"
_DIGITS = "0123456789"


def share_ledger(
    ledger_path: str, accounts: DataFrame, secret: str, outputs: Outputs
) -> DataFrame:
    """Overwrite ``shared_ledger`` and return its rows, plus the id and count columns it omits.

    The rows are checked for unmasked known numbers before anything is written to the table's path.
    """
    ledger = read_with_schema(outputs.spark, ledger_path, "ledger")
    pseudonymized = materialize(pseudonymize(ledger, accounts, secret))
    if leak_count := _match_known_numbers(pseudonymized, accounts).count():
        raise InvalidDataError(
            f"{leak_count} account numbers or branch codes were left unmasked"
        )
    outputs.table(SHARED_LEDGER).replace(
        pseudonymized.drop("id", "masked_count", "known_count")
    )
    return pseudonymized


def pseudonymize(ledger: DataFrame, accounts: DataFrame, secret: str) -> DataFrame:
    """Pseudonymise households and sources, and mask the digits of long or known numbers with ``X``.

    A number is known if it matches an account number or branch code in ``accounts``.
    ``masked_count`` counts a row's masked numbers, and ``known_count`` the known ones among them.
    """

    def is_known(number: Column) -> Column:
        return array_contains(coalesce("known", array()), number)

    def is_sensitive(number: Column) -> Column:
        return is_known(number) | (
            length(replace(number, lit("-"))) >= MIN_SUSPECT_DIGITS
        )

    def mask_segment(prefix: Column, number: Column) -> Column:
        masked = when(
            is_sensitive(number), translate(number, _DIGITS, "X" * len(_DIGITS))
        )
        return concat(prefix, coalesce(masked, number, lit("")))

    household_alias = pseudonymize_column("household_id", secret)
    source_alias = pseudonymize_column("source", secret)
    matches = _match_known_numbers(ledger, accounts).groupBy("id")
    matches = matches.agg(collect_list("number").alias("known"))
    joined = with_columns_no_pushdown(
        ledger.join(matches, "id", "left"), numbers=_extract_numbers()
    )
    segments = zip_with(split("description", _NUMBER_PATTERN), "numbers", mask_segment)
    return joined.select(
        "id",
        household_alias.alias("household_alias"),
        "date",
        "amount",
        array_join(segments, "").alias("description"),
        "transaction_type",
        source_alias.alias("source_alias"),
        "category",
        zeroifnull(array_size(F.filter("numbers", is_sensitive))).alias("masked_count"),
        zeroifnull(array_size(F.filter("numbers", is_known))).alias("known_count"),
    )


def pseudonymize_column(column: str, secret: str) -> Column:
    """Return the HMAC-SHA256 (RFC 2104) of ``<column>=<value>``, truncated to 128 bits.

    The key is the secret's digest. It is embedded in the query plan, so treat Spark's event logs
    as being as sensitive as the secret.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    message = concat(lit(f"{column}="), col(column).cast("string")).cast("binary")
    digest = sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256)
    return left(digest, lit(32))


def _extract_numbers() -> Column:
    return regexp_extract_all("description", lit(_NUMBER_PATTERN), 0)


def _match_known_numbers(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Explode ``rows`` to one row per distinct known ``number`` in the description."""
    known_numbers = accounts.select(
        explode(array("account_number", "bsb_number")).alias("number")
    )
    exploded = rows.withColumn("number", explode(array_distinct(_extract_numbers())))
    return skew_safe_join(
        exploded, known_numbers.dropna().distinct(), ["number"], "semi"
    )
