"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text reports the places where personal data can lie: at-signs, plus
signs, digits, URL schemes and account cues. Small parsers read outwards from each anchor to the
boundaries of the value and validate it. A text without anchors costs only that pass.

Kinds, each found from left to right without overlaps within the kind:

* ``email``: local part, ``@`` and a domain of at least two labels;
* ``ip``: four dotted numbers of at most 255;
* ``card``: 12 to 19 digits, singly spaced or hyphenated at most, that pass the Luhn check;
* ``phone``: a plus sign and 9 to 15 digits with usual punctuation;
* ``account``: an identifier with six digits or more after a cue such as ``IBAN`` or ``account no``
  (after ``IBAN``, one whose check digits are right);
* ``login``: the authority of a URL that carries a user name or password.

A candidate that fails its validation is passed over as a whole. Null and empty texts have no spans.
"""

from __future__ import annotations

import functools
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from citypanel.llm.storage import per_text

KINDS = ("email", "ip", "card", "phone", "account", "login")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_DOTTED = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?: (?:no|nr|number|id))?[.:#=]{0,2} ?([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")
_AUTHORITY = re.compile(r"[^\s/?#@]+@[A-Za-z0-9.-]+(?::[0-9]+)?")
_ACCOUNT_CUES = ("iban", "account", "acct")


@functools.cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for key in "@+0123456789":
        found.add_word(key, (key if key in "@+" else "digit", 1))
    found.add_word("://", ("scheme", 3))
    for cue in _ACCOUNT_CUES:
        for spelling in (cue, cue.upper(), cue.capitalize()):
            found.add_word(spelling, (cue, len(cue)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether a string of digits ends in its Luhn check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_iban(text: str) -> bool:
    """Whether an international account number has the right check digits."""
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{8,30}", text):
        return False
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the personal data in one text, by start, then in the order of KINDS.

    Offsets count code points; the end is exclusive.
    """
    if not text:
        return []
    spans: list[tuple[str, int, int]] = []
    passed = dict.fromkeys(KINDS, 0)
    for last, (anchor, width) in _anchors().iter(text):
        at = last - width + 1
        if anchor == "digit":
            if at >= passed["card"]:
                number = _SPACED_DIGITS.match(text, at)
                passed["card"] = number.end() if number else at + 1
                if number:
                    digits = number[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and passes_luhn(digits):
                        spans.append(("card", at, number.end()))
            if at >= passed["ip"]:
                address = _DOTTED.match(text, at)
                # Without an address here, none starts later in the same run of digits.
                passed["ip"] = (address or _DIGITS.match(text, at)).end()
                if address and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in address[0].split(".")):
                    spans.append(("ip", at, address.end()))
        elif anchor == "@":
            domain = _DOMAIN.match(text, at + 1)
            if domain:
                start = at
                while start > passed["email"] and text[start - 1] in _LOCAL_PART:
                    start -= 1
                if start < at:
                    spans.append(("email", start, domain.end()))
                    passed["email"] = domain.end()
        elif anchor == "+":
            number = _PHONE.match(text, at) if at >= passed["phone"] else None
            if number:
                passed["phone"] = number.end()
                if 9 <= sum(c in "0123456789" for c in number[0]) <= 15:
                    spans.append(("phone", at, number.end()))
        elif anchor == "scheme":
            authority = _AUTHORITY.match(text, last + 1)
            if authority:
                spans.append(("login", last + 1, authority.end()))
        elif at >= passed["account"]:
            account = _ACCOUNT.match(text, last + 1)
            if account:
                value = re.sub("[ -]", "", account[1])
                if passes_iban(value) if anchor == "iban" else sum(c.isdigit() for c in value) >= 6:
                    spans.append(("account", account.start(1), account.end(1)))
                    passed["account"] = account.end()
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def redact(text: str | None) -> str | None:
    """``text`` with every stretch of personal data replaced by its kind in angle brackets.

    Overlapping spans become one placeholder, named for the first. Null stays null.
    """
    spans = personal_spans(text)
    if not spans:
        return text
    parts, copied, covered = [], 0, 0
    for kind, start, end in spans:
        if start >= covered:
            parts += [text[copied:start], f"<{kind}>"]
        covered = copied = max(covered, end)
    return "".join([*parts, text[copied:]])


def personal_data(text: Column) -> Column:
    """Column with the spans of a text column: an array of ``(kind, start, end)``, never null."""

    @F.pandas_udf(SPANS_TYPE)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), span)) for span in personal_spans(t)])

    return find(F.coalesce(text, F.lit("")))


def redacted(text: Column) -> Column:
    """Column with a text column's personal data replaced by placeholders (see ``redact``)."""

    return per_text(redact, "string", text)
