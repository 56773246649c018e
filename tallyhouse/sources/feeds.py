"""Statement formats for the regular bank feeds.

To support another bank with day-first dates, add a :class:`Feed`. Banks with other conventions are
configured in a table instead; see :mod:`tallyhouse.sources.uploads`.
"""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from tallyhouse.model import TEXT, schema


@dataclass(frozen=True)
class Feed:
    """The statement file layout for one bank.

    ``fields`` are the internal column names. ``titles`` are the bank's header names for the
    same columns, or ``None`` if its files have no header. A feed has either an ``amount_field``
    or a ``debit_field`` and a ``credit_field``.
    """

    name: str
    source: str
    fields: tuple[str, ...]
    date_field: str
    description_field: str
    amount_field: str | None = None
    debit_field: str | None = None
    credit_field: str | None = None
    titles: tuple[str, ...] | None = None

    @property
    def text_schema(self) -> StructType:
        """An all-string schema; values are parsed after the scan so that none are lost on read."""
        return schema(**dict.fromkeys(self.fields, TEXT))

    @property
    def roles(self) -> dict[str, str]:
        """A mapping from each transaction attribute to the feed field that supplies it."""
        roles = {
            "date": self.date_field,
            "description": self.description_field,
            "amount": self.amount_field,
            "debit": self.debit_field,
            "credit": self.credit_field,
        }
        return {role: field for role, field in roles.items() if field}

    def title_of(self, field: str) -> str:
        """Return the bank's header name for ``field``, or ``field`` if there is no header."""
        return (self.titles or self.fields)[self.fields.index(field)]


SIGNED_FEED = Feed(
    name="signed_feed",
    source="Bank_A",
    fields=("date", "amount", "description"),
    date_field="date",
    description_field="description",
    amount_field="amount",
)

# The header of an account statement.
_ACCOUNT_TITLES = (
    "BSB Number",
    "Account Number",
    "Transaction Date",
    "Narration",
    "Cheque Number",
    "Debit",
    "Credit",
    "Balance",
    "Transaction Type",
)

DEBIT_CREDIT_FEED = Feed(
    name="debit_credit_feed",
    source="Bank_B",
    fields=tuple(title.lower().replace(" ", "_") for title in _ACCOUNT_TITLES),
    titles=_ACCOUNT_TITLES,
    date_field="transaction_date",
    description_field="narration",
    debit_field="debit",
    credit_field="credit",
)

# In order of precedence: deduplication across banks keeps the transaction from the first feed.
FEEDS = (SIGNED_FEED, DEBIT_CREDIT_FEED)
SOURCES = tuple(feed.source for feed in FEEDS)
