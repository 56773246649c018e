"""Reports on a ledger.

Every report aggregates before it ranks or compares, so window functions run over months, days or
categories and never over a household's transactions, however many. Functions with a ``by``
argument group by household by default; ``by=()`` treats the whole ledger as a single group.
"""
