import datetime
import re
import unicodedata
from decimal import ROUND_HALF_UP, Context, Decimal

MISSING_TOKENS = {"", "NULL", "NA", "N/A", "NaN"}


def read(text, data_type):
    """The value of a text, or None if it is unreadable."""
    name = data_type.simpleString()
    if text is None or name == "string":
        return text
    text = text.strip(" ")
    if name in ("int", "bigint"):
        if not re.fullmatch(r"-?[0-9]+(\.0)?", text):
            return None
        number = int(text.removesuffix(".0"))
        limit = 2 ** (31 if name == "int" else 63)
        return number if -limit <= number < limit else None
    if name == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if name == "date":
        try:
            return (
                datetime.date.fromisoformat(text)
                if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
                else None
            )
        except ValueError:
            return None
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    number = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
    return number if abs(number) < 10 ** (data_type.precision - 2) else None


def parse_clock(text):
    """The minute and half of a match clock."""
    match = re.fullmatch(r"([0-9]{1,3})(?:\+([0-9]{1,3}))?", (text or "").strip(" "))
    return (
        (int(match[1]) + int(match[2] or 0), 1 if int(match[1]) <= 45 else 2)
        if match
        else (None, None)
    )


def fold(name):
    letters = (
        c
        for c in unicodedata.normalize("NFD", name)
        if not unicodedata.category(c).startswith("M")
    )
    return " ".join("".join(letters).lower().split())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        above, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (left != right)))
    return row[-1]
