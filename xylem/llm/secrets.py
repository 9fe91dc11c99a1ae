"""Secrets in document texts: fixed patterns and character Markov models.

Keyed assignments, access keys and long hexadecimal strings are found by
pattern.  Any other long string is scored by two first-order character models,
one of random strings and one of ordinary identifiers; it is reported where
the log-likelihood ratio favours the random model clearly.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.llm.corpus import map_texts, read_documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)
ASSIGN_CHARS = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

# Strings that the models judge: long, with a letter.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Least log-likelihood ratio, in nats in all and per character.
MIN_RATIO = 12.0
MIN_RATIO_PER_CHAR = 0.35
# The same for strings without a digit, since long names and compound words look less ordinary.
MIN_RATIO_NO_DIGIT = 2.5
# Weight of the overall character frequencies, in transitions, after each character.
PRIOR = 20.0
# Documents whose identifiers the ordinary model is fitted on, and made random strings.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_RANDOM = 4_000

SCHEMA = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
          "spans string, n_random long")


def transitions(strings: Iterable[str]) -> Counter:
    """Counts of adjacent characters, the start of a string included as ``^``."""
    found: Counter = Counter()
    for s in strings:
        found.update(zip("^" + s, s))
    return found


def random_strings(n: int = SAMPLE_RANDOM, seed: int = 5) -> list[str]:
    """Labelled examples of random strings: hexadecimal, alphanumeric and base-64 ones."""
    rng = random.Random(seed)
    sets = ("0123456789abcdef", "0123456789ABCDEF", ALPHABET[:62], ALPHABET[:62], ALPHABET[:64])
    return ["".join(rng.choices(sets[i % len(sets)], k=rng.randint(20, 64))) for i in range(n)]


def _log_model(counts: Counter) -> dict[tuple[str, str], float]:
    """Log probability of each character after another; rare contexts fall back on frequencies."""
    single = Counter()
    for (_, b), n in counts.items():
        single[b] += n
    total = sum(single[b] for b in ALPHABET) + len(ALPHABET)
    model = {}
    for a in "^" + ALPHABET:
        seen = sum(counts[a, b] for b in ALPHABET)
        for b in ALPHABET:
            share = (single[b] + 1) / total
            model[a, b] = math.log((counts[a, b] + PRIOR * share) / (seen + PRIOR))
    return model


def fit_ratio(random_counts: Counter, ordinary_counts: Counter) -> dict[tuple[str, str], float]:
    """Log-likelihood ratio of every transition: random strings against ordinary ones."""
    random_model, ordinary_model = _log_model(random_counts), _log_model(ordinary_counts)
    return {pair: random_model[pair] - ordinary_model[pair] for pair in random_model}


def ordinary_transitions(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Counter:
    """Transitions in ordinary identifiers of ``sample`` documents, picked by hashed id.

    Strings inside a pattern match are labelled as secrets and left out.
    """
    chosen = (docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct())

    def make():
        def work(rows):
            counts: Counter = Counter()
            for text in rows["text"]:
                for pattern in (ASSIGN, ACCESS, HEX):
                    text = pattern.sub(" ", text or "")
                counts.update(transitions(re.findall(r"[A-Za-z0-9+/_=-]{4,}", text)))
            pairs = list(counts)
            return {"a": [p[0] for p in pairs], "b": [p[1] for p in pairs],
                    "n": [counts[p] for p in pairs]}
        return work

    rows = map_texts(docs.join(F.broadcast(chosen), "doc_id", "left_semi"), ["text"], make,
                     "a string, b string, n long")
    return Counter({(r.a, r.b): r.n for r in rows.groupBy("a", "b").agg(F.sum("n").alias("n")).collect()})


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the pattern matches, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def counts_up(s: str) -> bool:
    """Whether most characters follow the one before, as in a written-out alphabet."""
    return sum(ord(b) - ord(a) == 1 for a, b in zip(s, s[1:])) > len(s) / 2


def random_spans(text: str, ratio: dict, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Strings outside ``taken`` that the random model explains clearly better."""
    found = []
    for m in CANDIDATE.finditer(text):
        s = m[0]
        if not re.search("[A-Za-z]", s) or counts_up(s):
            continue
        if any(start < m.end() and m.start() < end for start, _, end in taken):
            continue
        gain = sum(ratio[pair] for pair in zip("^" + s, s))
        per_char = MIN_RATIO_PER_CHAR if re.search("[0-9]", s) else MIN_RATIO_NO_DIGIT
        if gain >= max(MIN_RATIO, per_char * len(s)):
            found.append((m.start(), 3, m.end()))
    return found


def _join(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, ratio: dict) -> DataFrame:
    """Secret spans of every document, in code points with exclusive ends.

    ``spans`` lists all of them as ``kind:start:end``; ``base_sha256`` is the
    digest of the same list for the pattern matches alone.  A null or empty
    text has no spans; repeated rows are scanned each.
    """
    def make():
        def work(rows):
            out = {name.split()[0]: [] for name in SCHEMA.split(", ")}
            out["doc_id"] = rows["doc_id"]
            for text in rows["text"]:
                base = base_spans(text or "")
                more = random_spans(text or "", ratio, base)
                kinds = Counter(kind for _, kind, _ in base)
                for name, n in (("n_assign", kinds[0]), ("n_access", kinds[1]), ("n_hex", kinds[2]),
                                ("n_random", len(more))):
                    out[name].append(n)
                out["base_sha256"].append(hashlib.sha256(_join(base).encode()).hexdigest())
                out["spans"].append(_join(sorted(base + more)))
            return out
        return work

    return map_texts(docs, [F.col("doc_id").cast("long"), "text"], make, SCHEMA)


def secret_spans(spark, data_dir: str) -> DataFrame:
    """Secret spans over the whole documents table, with models fitted on it."""
    docs = read_documents(spark, data_dir)
    ratio = fit_ratio(transitions(random_strings()), ordinary_transitions(docs))
    return scan_secrets(docs, ratio)
