"""Secrets in text: known formats, and strings that compression cannot explain."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known formats in the order in which spans at one place are listed; the last is found by compression.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: A text without any of these in lower case holds no assignment.
NAMED = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Words that make what follows them sensitive, and strings that could be a secret.
SENSITIVE = re.compile(r"passw|secret|token|api[ _-]?key|credential|private[ _-]?key|access[ _-]?key|bearer|AKIA", re.I | re.A)
SHORTEST = 16
STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
#: A single small letter between capitals, or capitals in a row after a small letter: one name seldom has two of these.
UNEVEN = re.compile(r"(?<=[A-Z])[a-z](?=[A-Z])|(?<=[a-z])[A-Z]{2,}")
#: Identifiers and phrases of ordinary code and configuration, which prime the compressor.
IDENTIFIERS = """
access_token refresh_token client_secret client_id api_key apikey password passwd username user_name email address
authorization bearer credential private_key public_key certificate signature session cookie header request response
config configuration settings environment variable default value example placeholder changeme your_api_key_here
function return import export class struct interface public private protected static const string integer boolean
true false null none undefined localhost database connection host port timeout endpoint service server application
first second number index length count total result error message exception warning debug information
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ xxxxxxxxxxxxxxxx 0000000000000000 1234567890
"""


class Novelty:
    """Measures how many compressed bytes a string adds to the text around it."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        import zstandard

        words = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False).compress

    def __call__(self, before: str, string: str, after: str) -> float:
        """Added bytes for each byte of ``string``: near 0 if it repeats what is known, up to about 1 if nothing explains it."""
        around = (before + after).encode()
        added = len(self.compress(around + string.encode())) - len(self.compress(around))
        return added / len(string)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Places of known formats as (start, kind, end)."""
    lower = text.lower()
    found = []
    if any(name in lower for name in NAMED):
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def surroundings(text: str, start: int, end: int, around: int) -> tuple[str, str, str]:
    """The text before a string, the string and the text after it, with blanks for other copies of it, which would explain it.

    In ``name=value`` a copy of the value counts, if it is long enough to be a string of its own.
    """
    string = text[start:end]
    value = max(string.split("="), key=len)
    copied = value if STRING.fullmatch(value) else string
    # Wider by one copy, so that none is cut in half where the surroundings end.
    wide = around + len(copied)
    before, after = (part.replace(copied, " " * len(copied)) for part in (text[max(0, start - wide):start], text[end:end + wide]))
    return before[-around:], string, after[:around]


def may_be_key(string: str) -> bool:
    """Keys mix digits and letters, or small letters and capitals without order; prose and identifiers seldom do."""
    letters = re.search("[A-Za-z]", string)
    return bool(letters and re.search("[0-9]", string)) or len(UNEVEN.findall(string)) >= 2


def novel_spans(text: str, novelty: Novelty, least: float, reach: int, around: int) -> list[tuple[int, int, int]]:
    """Strings near a sensitive word whose marginal compressed size is high, as (start, kind, end).

    A string that a sensitive word is part of starts with that word.  Words and
    strings are each found once and then walked side by side.
    """
    words = [m.span() for m in SENSITIVE.finditer(text)]
    strings = [m.span() for m in STRING.finditer(text)] if words else []
    found, done, i = [], 0, 0
    for start, end in words:
        low = max(done, start)
        while i < len(strings):
            first, last = max(strings[i][0], low), strings[i][1]
            if last - first >= SHORTEST:
                if first > end + reach:
                    break
                done = last
                if may_be_key(text[first:last]) and novelty(*surroundings(text, first, last, around)) >= least:
                    found.append((first, 3, last))
            i += 1
    return found


def find_secrets(docs: DataFrame, least: float = 0.5, reach: int = 40, around: int = 256) -> DataFrame:
    """Find secrets in every whole text.

    Known formats are assignments to names such as ``password``, access key
    ids and long hexadecimal strings.  In addition each string of 16 or more
    characters that starts within ``reach`` characters after a sensitive word
    is compressed together with the ``around`` characters on either side, by a
    compressor primed with common identifiers.  If it still adds ``least`` or
    more bytes per character, it is reported as ``novel``, whether or not a
    known format covers it.

    Returns ``doc_id``, the number of each kind (``n_assign, n_access, n_hex,
    n_novel``), ``base_sha256`` (hash of the known formats' spans) and
    ``spans``: ``kind:start:end`` in code points, by start and kind, joined by
    commas.  A null text counts as empty; repeated rows are each scanned, and an
    empty table gives none.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        novelty = Novelty()
        line = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        for texts in batches:
            rows = []
            for text in texts:
                text = text or ""
                base = sorted(known_spans(text))
                every = sorted(base + novel_spans(text, novelty, least, reach, around))
                kinds = [kind for _, kind, _ in every]
                rows.append([*map(kinds.count, range(4)), hashlib.sha256(line(base).encode()).hexdigest(), line(every)])
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
