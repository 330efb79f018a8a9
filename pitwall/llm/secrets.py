"""Find credentials in texts, and blank them, with one automaton for all rules.

The mirrored rules are compiled into one deterministic automaton that reads a text once
from its end to its beginning. Wherever it accepts, a match of some rule begins; from there
the rule's own small automata give the match's end. So each byte is read once for all
rules, and again only inside matches. Work is per row: there is no shuffle, and a long
text costs time in proportion to its length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, compress
from operator import getitem, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.automaton import Automaton, mirrored, parse


@dataclass(frozen=True)
class SecretRule:
    """A match is ``lead``, as long as it goes and in either case, then ``value``, then ``tail`` if it follows.

    A match whose value has fewer than ``least`` bytes is passed over, yet no other match
    of the rule begins inside it.
    """

    kind: str
    value: str
    least: int
    lead: str = ""
    tail: str = ""


#: Words that introduce a credential, cloud access keys, long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", r"[A-Za-z0-9+/_.=-]+", 6,
               lead=r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    # A run of fewer than 24 digits can't hold a match, so the length may stand in the pattern.
    SecretRule("hex", r"[0-9a-f]{24,}", 24),
)
# A private key goes on over long runs of base64 and a last short one, then over its END line. Headers may
# come first, and line ends may be written as \n. Without an END line the last run stands on a line of its own.
_GAP = r"([\x09\x0a\x0d\x20]|\\[nr])*"
_KEY_START = _GAP + r"((Proc-Type|DEK-Info):[\x20-\x5b\x5d-\x7e]*([\x0a\x0d]|\\[nr])+)*" + _GAP
_KEY_TAIL = (_KEY_START + f"([A-Za-z0-9+/=]{{20,}}{_GAP})*([A-Za-z0-9+/=]+{_GAP})?-----END [A-Z ]*PRIVATE KEY-----|"
             + _KEY_START + f"([A-Za-z0-9+/=]{{20,}}{_GAP})*[A-Za-z0-9+/=]{{20,}}" + r"(([\x0a\x0d]|\\[nr])+[A-Za-z0-9+/=]+)?")
#: Token formats that services publish.
SERVICE_RULES = (
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    SecretRule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27, tail=_KEY_TAIL),
)
ALL_RULES = BASE_RULES + SERVICE_RULES

_SPANS = "array<struct<kind:string,start:int,end:int>>"
_LATER_BYTES = bytes(range(0x80, 0xC0))        # UTF-8: all bytes of a character but the first


class _Scanner:
    def __init__(self, rules: tuple[SecretRule, ...]):
        trees = [(parse(r.lead, either_case=True), parse(r.value)) for r in rules]
        self.rules = rules
        self.begins = Automaton([mirrored(("cat", list(t))) for t in trees], anywhere=True)
        self.parts = [(Automaton([lead], False), Automaton([value], False)) for lead, value in trees]
        self.tails = [Automaton([parse(r.tail)], False) if r.tail else None for r in rules]

    def matches(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) in bytes, leftmost first; matches of one rule don't overlap."""
        begins = self.begins
        rows = accumulate(data.translate(begins.classes)[::-1], getitem, initial=begins.start)
        found, ends = [], [0] * len(self.rules)
        starts = list(compress(range(len(data), -1, -1), map(itemgetter(-1), rows)))
        for start in reversed(starts):
            for i, (lead, value) in enumerate(self.parts):
                if start < ends[i] or (middle := lead.longest(data, start)) < 0:
                    continue
                if (end := value.longest(data, middle)) > 0:
                    long_enough = end - middle >= self.rules[i].least
                    if self.tails[i]:
                        end = max(end, self.tails[i].longest(data, end))
                    ends[i] = end
                    if long_enough:
                        found.append((start, i, end))
        return found

    def spans(self, data: bytes) -> list[dict]:
        """The matches in code points."""
        found = self.matches(data)
        places, chars, before = {}, 0, 0
        for at in sorted({x for start, _, end in found for x in (start, end)}):
            chars += len(data[before:at].translate(None, _LATER_BYTES))
            places[at], before = chars, at
        return [{"kind": self.rules[i].kind, "start": places[start], "end": places[end]}
                for start, i, end in found]


@lru_cache(maxsize=8)
def _scanner(rules: tuple[SecretRule, ...]) -> _Scanner:       # compiled once in each Python worker
    return _Scanner(rules)


def _texts(texts: pa.Array):
    """The texts as UTF-8, one at a time; null is empty."""
    for value in texts.cast(pa.binary()):
        yield value.as_py() or b""


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = ALL_RULES) -> Column:
    """All secrets of a text: kind, start and end in code points (end exclusive), by start.

    A null or empty text has none. Spans of different kinds may overlap.
    """
    @F.arrow_udf(_SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([_scanner(rules).spans(data) for data in _texts(texts)], kinds)

    return scan(text)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES,
                 text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """``docs`` with the spans of each text's secrets in ``out_col`` (an older one is replaced)."""
    return docs.withColumn(out_col, secret_spans(F.col(text_col), rules))


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES,
                   text_col: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by ``<kind>``; overlapping ones by the first one's kind.

    A null text stays null.
    """
    @F.arrow_udf("string")
    def blank(texts: pa.Array) -> pa.Array:
        out = []
        for data in _texts(texts):
            parts, done = [], 0
            for start, i, end in _scanner(rules).matches(data):
                if start >= done:
                    parts += [data[done:start], f"<{rules[i].kind}>".encode()]
                done = max(done, end)
            out.append((b"".join(parts) + data[done:]).decode())
        return pa.array(out, pa.string())

    text = F.col(text_col)
    return docs.withColumn(text_col, F.when(text.isNotNull(), blank(text)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: secrets of each base kind, a digest of where they are, and every span."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    base = [rule.kind for rule in BASE_RULES]

    def of(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(kinds))

    return found.select(
        "doc_id",
        *(F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(span_list(of(base)), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"))
