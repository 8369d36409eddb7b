"""Lenient parsing of free-form date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_order_date(text: Column) -> Column:
    """The date of text such as '2026-03-14', ' 2026-03-14 10:22:31 ' or
    '2026-03-14T10:22:31Z'.

    Surrounding white space is removed; the first ten characters must be a
    valid yyyy-mm-dd date and anything after them must start with a space or
    'T'. Other forms (dd/mm/yyyy, empty, null) give null.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    head = F.substring(t, 1, 10)
    rest = F.substring(t, 11, 1)
    shaped = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & ((F.length(t) == 10) | rest.isin(" ", "T"))
    return F.when(shaped, F.try_to_date(head, "yyyy-MM-dd"))


def parse_sale_day(text: Column) -> Column:
    """As :func:`parse_order_date`, and also dd/mm/yyyy if nothing follows it."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.coalesce(parse_order_date(text), F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy")))
