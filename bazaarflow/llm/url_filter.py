"""Judge web addresses by wildcard rules, all rules at once.

Rules are compiled into one bit-parallel automaton (Shift-And).  Every rule
owns a run of bits, one for each character that it expects; the runs lie side
by side in 64-bit words.  Reading a character takes one shift, an AND with that
character's mask and a second mask for the wildcards, for all rules together
and for all addresses of a batch together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.tables import read_corpus

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, on paths that start with ``path``.

    Both may hold wildcards: ``*`` stands for any run of characters without a
    slash, ``?`` for one such character.
    """

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: The corpus' own rules; the longest one that fits decides.
CORPUS_RULES = (
    Rule(ALLOW, "com", "/"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"), Rule(BLOCK, "net", "/fr/"),
)


class Automaton:
    """Rules packed into masks over bytes, longest rule first."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = sorted(rules, key=lambda r: (-len(r.name), r.name))
        # The leading wildcard admits subdomains; the address is read as ".host/path".
        patterns = [f"*.{r.host}{r.path}".encode() for r in self.rules]
        bits = sum(len(p.replace(b"*", b"")) + 1 for p in patterns)
        self.words = max(1, -(-bits // 64))
        self.expects = np.zeros((256, self.words), dtype=np.uint64)
        self.repeats = np.zeros((256, self.words), dtype=np.uint64)
        self.start = np.zeros(self.words, dtype=np.uint64)
        self.accepts: list[tuple[int, np.uint64]] = []
        no_slash = [b for b in range(256) if b != ord("/")]
        at = 0
        for pattern in patterns:
            self._set(self.start, at)
            for c in pattern:
                if c == ord("*"):
                    self._set(self.repeats, at, no_slash)
                else:
                    at += 1
                    self._set(self.expects, at, no_slash if c == ord("?") else [c])
            self._set(self.repeats, at, range(256))  # whatever follows a matched path
            self.accepts.append((at // 64, np.uint64(1 << at % 64)))
            at += 1

    @staticmethod
    def _set(masks: np.ndarray, bit: int, characters=None) -> None:
        word, value = bit // 64, np.uint64(1 << bit % 64)
        if characters is None:
            masks[word] |= value
        else:
            masks[list(characters), word] |= value

    def best_rule(self, addresses: list[bytes]) -> np.ndarray:
        """Place of the longest fitting rule for each address, or the number of rules."""
        order = np.argsort([-len(a) for a in addresses], kind="stable")
        lengths = np.array([len(addresses[i]) for i in order], dtype=np.int64)
        text = np.frombuffer(b"".join(addresses[i] for i in order), dtype=np.uint8)
        offsets = np.cumsum(lengths) - lengths
        state = np.tile(self.start, (len(addresses), 1))
        for k in range(lengths[0] if len(lengths) else 0):
            live = int(np.searchsorted(-lengths, -k, side="left"))  # addresses longer than k come first
            read = text[offsets[:live] + k]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.expects[read]) | (now & self.repeats[read])
        best = np.full(len(addresses), len(self.rules))
        for i, (word, bit) in reversed(list(enumerate(self.accepts))):
            best[order[(state[:, word] & bit) != 0]] = i
        return best


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = CORPUS_RULES, default: str = ALLOW) -> DataFrame:
    """One row per page: (page_id, host, path, rule, verdict).

    ``rule`` is the longest rule that fits, null if none does; the verdict is
    the rule's, else ``default``.  A null address, or one without ``://``, has
    an empty host and path and fits no rule.
    """
    automaton = Automaton(tuple(rules))
    names = [r.name for r in automaton.rules] + [None]
    verdicts = [r.verdict for r in automaton.rules] + [default]

    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            found = automaton.best_rule([f".{h}{p}".encode() for h, p in zip(hosts.to_pylist(), paths.to_pylist())])
            yield pa.StructArray.from_arrays([pa.array([names[i] for i in found], pa.string()),
                                              pa.array([verdicts[i] for i in found], pa.string())], names=["rule", "verdict"])

    judged = F.arrow_udf(judge, "rule string, verdict string")
    host, path = host_and_path(F.col("url"))
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .select("page_id", "host", "path", judged("host", "path").alias("j"))
            .select("page_id", "host", "path", "j.rule", "j.verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(read_corpus(spark, folder, "pages"))
