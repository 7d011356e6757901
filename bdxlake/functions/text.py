"""Column expressions for comparing and defaulting the text codes of a bordereau."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c: Column | str) -> Column:
    """Comparison form of a name or code: upper case, trailing spaces removed.

    Bordereaux arrive as typed by each sender, so names and keys are matched
    ignoring case and trailing spaces throughout.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.rtrim(c))


def blank_to_zero(c: Column | str) -> Column:
    """The key-part default: NULL or blank (all-space) text becomes '0'."""
    c = F.col(c) if isinstance(c, str) else c
    c = c.cast("string")
    return F.when(c.isNull() | (F.rtrim(c) == ""), F.lit("0")).otherwise(c)


def filled(c: Column | str) -> Column:
    """Whether a text is there and not blank; NULL for NULL."""
    return F.rtrim(c) != ""


def clean_item(c: Column) -> Column:
    """Turn line feeds, carriage returns, tabs and no-break spaces into spaces, then trim."""
    return F.trim(F.translate(c, "\n\r\t\u00a0", "    "))


def like_to_regex(text: str) -> str:
    """Regex for the LIKE pattern '%' + text + '%', character classes included.

    '%' is any run, '_' one character and '[a-c]' / '[^a-c]' a character class;
    everything else is literal. Letters match ignoring case.
    """
    out = []
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[":
            close = text.find("]", i + 1)
            if close == -1:
                out.append(re.escape(ch))
            else:
                body = text[i + 1 : close]
                neg = body.startswith("^")
                if neg:
                    body = body[1:]
                body = "".join("\\" + b if b in "\\[]^" else b for b in body)
                out.append("[" + ("^" if neg else "") + body + "]")
                i = close
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?is)^.*" + "".join(out) + ".*$"


def literal_pieces(text: str, size: int) -> list[str]:
    """Lower-case runs of `size` ASCII characters that every text matching `like_to_regex(text)` holds."""
    runs = re.split(r"%|_|\[[^\]]*\]", text)
    pieces = {run[i : i + size].lower() for run in runs for i in range(len(run) - size + 1)}
    return sorted(p for p in pieces if p.isascii())
