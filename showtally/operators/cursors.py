"""Paging by cursor: continuing after the last row that a client saw, however deep and across refreshes.

A page by number has to count off all rows before it, and shifts when the report changes. A cursor instead becomes a
filter on the sort values, so every page costs what the first does and nothing is written.

The order is made total by all remaining columns. Rows that still tie are copies of each other, and a cursor only has
to know how many of them were read. It thus marks a gap between two rows, from which a client can go either way.
"""

import base64
import json
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from showtally.errors import InputError
from showtally.functions.predicates import all_of
from showtally.operators.paging import PAGE_SIZE, sort_keys, top_n_per_group


class Cursor(NamedTuple):
    """The ``values``, as text, that the last row read has in the columns of ``order``, and how many such were ``seen``.

    In an order, a leading minus sorts a column descending. Nulls come last either way.
    """

    order: tuple[str, ...]
    values: tuple[str | None, ...]
    seen: int

    def token(self) -> str:
        """The cursor as text that can stand in a URL."""
        return base64.urlsafe_b64encode(json.dumps(self).encode()).decode()

    @classmethod
    def parse(cls, token: str) -> Self:
        """The cursor that a client has sent back; raises ``InputError`` if the text is none."""
        try:
            order, values, seen = json.loads(base64.urlsafe_b64decode(token))
            texts = [None if value is None else str(value) for value in values]
            pairs = zip(map(str, order), texts, strict=True)
            return cls(*zip(*pairs), max(int(seen), 0))
        except (TypeError, ValueError) as error:
            raise InputError(f"Not a cursor: {token!r}.") from error


class Page(NamedTuple):
    """The rows served, the cursor from which to ask for the next ones, and whether there are any."""

    rows: list[Row]
    cursor: Cursor | None
    has_more: bool


def total_order(order: Sequence[str], columns: Sequence[str]) -> tuple[str, ...]:
    """The order followed by the columns that it does not name, ascending."""
    named = _sort_column_names(order)
    if unknown := set(named) - set(columns):
        raise ValueError(
            f"Cannot sort by {sorted(unknown)}; the rows have {list(columns)}."
        )
    return (*order, *(name for name in columns if name not in named))


def page_after(
    rows: DataFrame,
    order: Sequence[str],
    cursor: Cursor | None = None,
    size: int = PAGE_SIZE,
) -> Page:
    """The next rows in the order: further copies of the cursor's row, and then those that sort after it.

    Without a cursor this is the first page. The cursor's own row need not exist any more. A page without rows hands
    the cursor back, so that a client can wait for more.
    """
    _validate_page_size(size)
    order = total_order(order, rows.columns)
    if cursor is not None:
        rows = _unread(
            rows,
            order,
            _parse_cursor_values(cursor, rows, order),
            F.lit(cursor.seen),
            size + 1,
        )
    found, texts = _collect_first_rows(rows, order, sort_keys(order), size + 1)
    if not found:
        return Page([], cursor, False)
    last = texts[:size][-1]
    earlier = cursor.seen if cursor is not None and cursor.values == last else 0
    return Page(
        found[:size],
        Cursor(order, last, earlier + texts[:size].count(last)),
        len(found) > size,
    )


def page_before(
    rows: DataFrame,
    order: Sequence[str],
    cursor: Cursor | None = None,
    size: int = PAGE_SIZE,
) -> Page:
    """The rows that lead up to a cursor, still in the order, and the cursor before the first of them.

    Without a cursor these are the last rows. The cursors of both directions are interchangeable. A page that begins
    among copies of one row costs a second scan, to count them.
    """
    _validate_page_size(size)
    order = total_order(order, rows.columns)
    read = (
        rows
        if cursor is None
        else _rows_through_cursor(
            rows,
            order,
            _parse_cursor_values(cursor, rows, order),
            min(cursor.seen, size + 1),
        )
    )
    backwards = [
        F.asc_nulls_first(key[1:]) if key.startswith("-") else F.desc_nulls_first(key)
        for key in order
    ]
    found, texts = _collect_first_rows(read, order, backwards, size + 1)
    if not found:
        return Page([], cursor, False)
    start = Cursor(order, texts[:size][-1], 0)
    if start.values in texts[size:]:
        copies = rows.filter(
            _equals_cursor(order, _parse_cursor_values(start, rows, order))
        ).count()
        if cursor is not None and cursor.values == start.values:
            copies = min(copies, cursor.seen)
        start = start._replace(seen=copies - texts[:size].count(start.values))
    return Page(found[:size][::-1], start, len(found) > size)


def fetch_pages_after(
    rows: DataFrame,
    cursors: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    size: int = PAGE_SIZE,
) -> DataFrame:
    """What ``page_after`` gives, for many clients in one pass. Each reads the rows that have its ``groups``.

    A row of ``cursors`` has the group's columns, the ``last`` row read as a struct, and how many such were ``seen``.
    It is returned moved on, with the ``page`` as an array of rows, and can be passed in again for the next page.
    """
    _validate_page_size(size)
    order, client = total_order(order, rows.columns), F.struct(*groups).alias("client")
    asked = cursors.select(client, "last", "seen")
    values = [F.col("last")[name] for name in _sort_column_names(order)]
    unread = _unread(
        rows.select("*", client).join(asked, "client"),
        order,
        values,
        F.col("seen"),
        size,
    )
    numbered = F.struct("position", F.struct(*rows.columns).alias("row"))
    leaders = top_n_per_group(unread, ["client"], sort_keys(order), size, "position")
    pages = leaders.groupBy("client").agg(
        F.sort_array(F.collect_list(numbered))["row"].alias("page")
    )

    page = F.coalesce("page", F.array())
    last = F.coalesce(F.try_element_at(page, F.lit(-1)), "last")
    earlier = F.when(last.eqNullSafe(F.col("last")), F.col("seen")).otherwise(0)
    seen = earlier + F.size(F.filter(page, lambda row: row.eqNullSafe(last)))
    moved = page.alias("page"), last.alias("last"), seen.alias("seen")
    return asked.join(pages, "client", "left").select("client.*", *moved)


def _validate_page_size(size: int) -> None:
    if size < 1:
        raise ValueError(f"A page has at least one row, not {size}.")


def _sort_column_names(order: Sequence[str]) -> list[str]:
    return [key.removeprefix("-") for key in order]


def _parse_cursor_values(
    cursor: Cursor, rows: DataFrame, order: Sequence[str]
) -> list[Column]:
    """A cursor's values in their columns' types. They come from a client, so they are checked; that needs no job."""
    if cursor.order != order:
        raise InputError("The cursor belongs to another order or report.")
    values = [
        F.lit(text).try_cast(rows.schema[name].dataType)
        for name, text in zip(_sort_column_names(order), cursor.values)
    ]
    (nulls,) = (
        rows.sparkSession.sql("VALUES (1)").select(*map(F.isnull, values)).collect()
    )
    if list(nulls) != [text is None for text in cursor.values]:
        raise InputError(
            f"The values of the cursor do not fit the report: {cursor.values}."
        )
    return values


def _collect_first_rows(
    rows: DataFrame, order: Sequence[str], keys: Sequence[Column], limit: int
) -> tuple[list, list]:
    """The first rows by these keys, and for each the values that a cursor would hold. No task passes on more."""
    as_text = F.array(
        *[F.col(name).cast("string") for name in _sort_column_names(order)]
    )
    found = rows.orderBy(*keys).limit(limit).select(F.struct("*"), as_text).collect()
    return [row for row, _ in found], [tuple(texts) for _, texts in found]


def _equals_cursor(order: Sequence[str], values: Sequence[Column]) -> Column:
    return all_of(
        F.col(name).eqNullSafe(value)
        for name, value in zip(_sort_column_names(order), values)
    )


def _sorts_before(order: Sequence[str], values: Sequence[Column]) -> Column:
    """True for the rows that come before these values. With literals it is a filter that reaches the scan."""
    before = F.lit(False)
    for key, value in reversed(list(zip(order, values))):
        column = F.col(key.removeprefix("-"))
        short = (column > value) if key.startswith("-") else (column < value)
        before = (
            short
            | (value.isNull() & column.isNotNull())
            | (column.eqNullSafe(value) & before)
        )
    return before


def _sorts_after(order: Sequence[str], values: Sequence[Column]) -> Column:
    """True for the rows that come after these values. With literals it is a filter that reaches the scan."""
    after = F.lit(False)
    for key, value in reversed(list(zip(order, values))):
        column = F.col(key.removeprefix("-"))
        beyond = (column < value) if key.startswith("-") else (column > value)
        after = (value.isNotNull() & (beyond | column.isNull())) | (
            column.eqNullSafe(value) & after
        )
    return after


def _unread(
    rows: DataFrame,
    order: Sequence[str],
    values: Sequence[Column],
    seen: Column,
    limit: int,
) -> DataFrame:
    """The rows after a cursor, and up to ``limit`` unread copies of its own. Copies are counted, never skipped."""
    copies = _limit_duplicates(
        rows.filter(_equals_cursor(order, values)),
        F.least(F.col("_copies") - seen, F.lit(limit)),
    )
    return rows.filter(_sorts_after(order, values)).unionByName(copies)


def _rows_through_cursor(
    rows: DataFrame, order: Sequence[str], values: Sequence[Column], limit: int
) -> DataFrame:
    """The rows before a cursor's own, and up to ``limit`` copies of that."""
    copies = _limit_duplicates(
        rows.filter(_equals_cursor(order, values)), F.least("_copies", F.lit(limit))
    )
    return rows.filter(_sorts_before(order, values)).unionByName(copies)


def _limit_duplicates(rows: DataFrame, wanted: Column) -> DataFrame:
    """Each distinct row as often as is ``wanted``, which may refer to its number of ``_copies``."""
    counted = (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
        .filter(wanted > 0)
    )
    each = F.explode(F.sequence(F.lit(1).cast("long"), wanted.cast("long")))
    return counted.withColumn("_copies", each).drop("_copies")
