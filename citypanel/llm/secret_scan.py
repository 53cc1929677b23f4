"""Secrets in texts: known formats, and strings too random to be words.

Everything here is a column expression of built-in functions, so a scan needs no shuffle and no
Python on the executors. Kinds:

* ``assign``: a value of 12 characters or more after ``password``, ``token`` or a similar name;
* ``access``: an access-key id, ``AKIA`` and at least 14 more capitals or digits;
* ``hex``: 16 or more lower-case hexadecimal digits;
* ``entropy``: a stretch of a long unbroken string in which a window of ``WINDOW`` characters has a
  higher Shannon entropy than ordinary text of its character class. The window slides by one
  character at a time; only the counts of the character that enters and of the one that leaves
  change. Allow-listed strings and what another kind already covers are not reported.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
# The look-aheads and look-behinds only let the search skip places where no match can start.
ASSIGNED = r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
LONG_HEX = r"(?<![0-9a-f])[0-9a-f]{16,}+"

WINDOW = 20
#: Stands for what an assignment covers while the rest of a text is searched; no text holds this code point.
COVERED = "\uffff"
#: Unbroken strings that can hold a window.
CANDIDATE = r"(?<![A-Za-z0-9+/_\x{ffff}-])[A-Za-z0-9+/_\x{ffff}-]{20,}+"
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Character classes from narrow to wide: their symbols and the entropy in bits that is suspicious.
CLASSES = (("0123456789", 3.1), ("0123456789abcdefABCDEF", 3.3), ("0123456789" + LETTERS + "+/_-", 3.8))
#: The same for strings without a digit, if capitals stand together in two places; others are words or joined words.
LETTERS_ONLY = (LETTERS + "+/_-", 3.9)
MIXED_CASE = "[A-Z]{2}.*[a-z].*[A-Z]{2}"
#: Harmless strings: placeholders, documentation samples, identifiers with a fixed layout, paths of words.
ALLOWED = (r"(?i:example|sample|dummy|placeholder|xxxx|0123456789|abcdefgh)"
           r"|^(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$|^[0-9]{4}-[0-9]{2}-[0-9]{2}"
           r"|^/?(?:(?:[A-Z]?[a-z0-9_-]{1,18}|[A-Z_]{1,12})/)++(?:[A-Z]?[a-z0-9_-]{0,18}|[A-Z_]{1,12})$|^[0-9]+$")

_SPAN = "struct<kind:string,start:int,end:int>"
#: Matches whose spans are collected in one fold. A fold copies what it has gathered at every step.
BLOCK = 64


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _pieces(text: Column, pattern: str) -> Column:
    """The matches of ``pattern``, each after the ``gap`` before it; the last gap has no match."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans of the non-overlapping matches of ``pattern``, in code points; ``keep`` tests a match's text.

    What lies between the matches gives their places, in one pass over the pieces.
    """
    none = F.array().cast(f"array<{_SPAN}>")

    def width(piece: Column) -> Column:
        return F.length(piece["gap"]) + F.coalesce(F.length(piece["match"]), F.lit(0))

    def add(done: Column, piece: Column) -> Column:
        end = done["at"] + width(piece)
        span = F.struct(F.lit(kind).alias("kind"), (done["at"] + F.length(piece["gap"])).alias("start"), end.alias("end"))
        wanted = piece["match"].isNotNull() & (keep(piece["match"]) if keep else F.lit(True))
        return F.struct(end.alias("at"), F.when(wanted, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    def collect(pieces: Column) -> Column:
        def block(number: Column) -> Column:
            return F.slice(pieces, number * BLOCK + 1, BLOCK)

        def of_block(widths: Column, number: Column) -> Column:
            before = F.aggregate(F.slice(widths, F.lit(1), number), F.lit(0), lambda total, one: total + one)
            return F.aggregate(block(number), F.struct(before.alias("at"), none.alias("spans")), add,
                               lambda done: done["spans"])

        numbers = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK).cast("int"))
        widths = F.transform(numbers, lambda number: F.aggregate(
            block(number), F.lit(0), lambda total, piece: total + width(piece)))
        return _bound(widths, lambda widths: F.flatten(F.transform(widths, lambda _, number: of_block(widths, number))))

    return F.when(text.rlike(pattern), _bound(_pieces(text, pattern), collect)).otherwise(none)


def _is_long_assignment(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGNED, 2)) >= MIN_ASSIGNED


def known_secrets(text: Column) -> Column:
    """Array of ``(kind, start, end)`` for the known formats."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(_spans(text, ASSIGNED, "assign", _is_long_assignment),
                    _spans(text, ACCESS_KEY, "access"), _spans(text, LONG_HEX, "hex"))


def _in_order(spans: Column) -> Column:
    rank = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(rank), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                              s["end"].alias("end")))


def _class_entropy(value: Column, symbols: str, limit: float) -> Column:
    """Whether a window of ``value`` made of ``symbols`` only has an entropy of at least ``limit`` bits.

    The entropy of a window of w characters is log2(w) - sum(c * log2(c)) / w over its counts c. The
    fold keeps the counts and the sum, and corrects both for each character that enters or leaves.
    """
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)))
    most = F.lit((math.log2(WINDOW) - limit) * WINDOW + 1e-9)
    zero = F.struct(F.array_repeat(F.lit(0), len(symbols) + 1).alias("counts"), F.lit(0.0).alias("sum"),
                    F.lit(False).alias("hot"))

    def number(character: Column) -> Column:
        """A character's place in the class, from 1; what is not in the class shares the last number."""
        found = F.instr(F.lit(symbols), character)
        return F.when(found > 0, found).otherwise(len(symbols) + 1)

    def moves(numbers: Column) -> Column:
        """Who enters and who leaves at each place: 0 while the window fills, -1 when it is first full."""
        filling = F.concat(F.array_repeat(F.lit(0), WINDOW - 1), F.array(F.lit(-1)))
        return F.arrays_zip(numbers.alias("new"),
                            F.concat(filling, F.slice(numbers, 1, F.size(numbers) - WINDOW)).alias("old"))

    def slide(state: Column, move: Column) -> Column:
        counts = state["counts"]
        same = move["new"] == move["old"]
        entering = F.element_at(counts, move["new"])
        leaving = F.when(move["old"] > 0, F.element_at(counts, F.greatest(move["old"], F.lit(1)))).otherwise(0)
        total = state["sum"] + F.element_at(terms, entering + 2) - F.element_at(terms, entering + 1) + F.when(
            leaving > 0, F.element_at(terms, leaving) - F.element_at(terms, leaving + 1)).otherwise(0.0)
        changed = F.transform(counts, lambda c, i: c + F.when(i + 1 == move["new"], 1).when(
            i + 1 == move["old"], -1).otherwise(0))
        # A move that changes nothing, or comes after a hit, leaves the state as it is.
        return F.when(state["hot"] | same, state).otherwise(_bound(
            F.struct(changed.alias("counts"), total.alias("sum")),
            lambda now: F.struct(now["counts"].alias("counts"), now["sum"].alias("sum"),
                                 ((move["old"] != 0) & (now["sum"] <= most)
                                  & (F.element_at(now["counts"], -1) == 0)).alias("hot"))))

    # Splitting once gives every character in one step; asking a string for its n-th would count from its start.
    return _bound(F.transform(F.split(value, ""), number),
                  lambda numbers: F.aggregate(moves(numbers), zero, slide, lambda s: s["hot"]))


def is_random(value: Column) -> Column:
    """Whether a string of ``WINDOW`` characters or more has a window of high entropy for its character class.

    Allow-listed strings do not count as random, nor do words joined without a digit.
    """
    hot = F.lit(False)
    for symbols, limit in CLASSES:
        hot = hot | _class_entropy(value, symbols, limit)
    return (F.when(value.rlike(ALLOWED), False).when(value.rlike("[0-9]"), hot)
            .when(value.rlike(MIXED_CASE), _class_entropy(value, *LETTERS_ONLY)).otherwise(False))


def _without_assignments(text: Column) -> Column:
    """The text with every character of a reported assignment replaced by ``COVERED``."""
    text = F.replace(text, F.lit(COVERED), F.lit(" "))
    covered = F.transform(_pieces(text, ASSIGNED), lambda piece: F.concat(piece["gap"], F.when(
        _is_long_assignment(piece["match"]), F.repeat(F.lit(COVERED), F.length(piece["match"])))
        .otherwise(F.coalesce(piece["match"], F.lit("")))))
    return F.when(text.rlike(ASSIGNED), F.array_join(covered, "")).otherwise(text)


def secrets(text: Column) -> Column:
    """Array of ``(kind, start, end)`` of all secrets in a text column; null and empty texts have none.

    The time grows with the length of a text, also of one without a break or with very many secrets.
    """
    text = F.coalesce(text, F.lit(""))
    known_inside = f"{COVERED}|{ACCESS_KEY}|{LONG_HEX}"
    random = _bound(_without_assignments(text), lambda rest: _spans(
        rest, CANDIDATE, "entropy", lambda found: ~found.rlike(known_inside) & is_random(found)))
    return _in_order(F.concat(known_secrets(text), random))
