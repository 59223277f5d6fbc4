"""Grouping of spelling variants: words one edit apart, led by the most frequent of them.

Two words one edit apart share the letters before the edit and those behind it.  So words meet
under all they share but for an open middle: at first one half of the word, and a smaller part
wherever more than a bounded number of words would meet.  Each meeting is an initial state of the
vocabulary's minimal acceptor.  From there, the acceptor is composed with a transducer that makes
one edit, and with the acceptor again; the pairs of words on accepted paths are near.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import LoopTable, reliable_checkpoint
from panelkit.sources import Tables

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words that meet under more than this many, or under a middle of more letters than this, are parted.
MOST_WORDS = 5_000
LONGEST_MIDDLE = 256


# ---- automata ----------------------------------------------------------------------------

class Acceptor:
    """The minimal deterministic acceptor of some words, and the pairs of them one edit apart.

    A state is a number; equal states accept the same words.  ``moves[state]`` holds its
    transitions, with the empty letter if a word may end there.
    """

    def __init__(self):
        self.moves: list[dict[str, int]] = []
        self.states: dict[tuple, int] = {}
        self.shared: dict[tuple[int, int], list[str]] = {}
        self.near: dict[int, list[tuple[str, str]]] = {}

    def state(self, words: list[str]) -> int:
        """The state that accepts exactly these different words."""
        rests: dict[str, list[str]] = defaultdict(list)
        for word in words:
            rests[word[:1]].append(word[1:])
        moves = {letter: self.state(rest) if letter else -1 for letter, rest in sorted(rests.items())}
        key = tuple(moves.items())
        if key not in self.states:
            self.states[key] = len(self.moves)
            self.moves.append(moves)
        return self.states[key]

    def common(self, one: int, other: int) -> list[str]:
        """Words that both states accept."""
        pair = (one, other) if one < other else (other, one)
        if pair not in self.shared:
            theirs = self.moves[other]
            self.shared[pair] = [letter + rest for letter, to in self.moves[one].items() if letter in theirs
                                 for rest in (self.common(to, theirs[letter]) if letter else ("",))]
        return self.shared[pair]

    def near_pairs(self, state: int) -> list[tuple[str, str]]:
        """Pairs of accepted words one edit apart, each pair once.

        The transducer copies letters for as long as the words agree.  Then it replaces one letter, or
        puts one in, and copies the rest.
        """
        if state in self.near:
            return self.near[state]
        moves = [move for move in self.moves[state].items() if move[0]]
        pairs = [(letter + one, letter + other) for letter, to in moves for one, other in self.near_pairs(to)]
        for place, (letter, to) in enumerate(moves):
            pairs += [(letter + rest, other + rest) for other, at in moves[:place] for rest in self.common(to, at)]
            pairs += [(letter + rest, rest) for rest in self.common(to, state) if rest[:1] != letter]
        self.near[state] = pairs
        return pairs


def near_words(words: list[str], counts: list[int], size: int, low: int, high: int, acceptor: Acceptor) -> dict[str, list]:
    """[near words, count of the best, the best] of the words of one meeting that have near ones there.

    The best near word is the most frequent, on a tie the first in order.  Pairs of two longer words
    belong to another meeting, and so do pairs that still agree where the open middle ends.
    """
    behind = size - high
    members = {word[low : len(word) - behind]: (word, n) for word, n in zip(words, counts)}
    found: dict[str, list] = {}
    for pair in acceptor.near_pairs(acceptor.state(list(members))):
        short, long = sorted(pair, key=len)
        if len(short) > high - low or (behind and long.startswith(short)):
            continue
        for (word, _), (other, n) in (members[short], members[long]), (members[long], members[short]):
            best = found.setdefault(word, [0, 0, ""])
            best[0] += 1
            if (-n, other) < (-best[1], best[2]):
                best[1:] = n, other
    return found


# ---- words -------------------------------------------------------------------------------

def text_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word) of every run of Latin letters in the whole texts, A to Z in lower case."""
    runs = docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.regexp_extract_all(text, F.lit(f"({RUN})"), 1)).alias("word"))
    return runs.withColumn("word", F.translate("word", UPPER, UPPER.lower()))


def count_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of the different words with at least that many code points and occurrences."""
    long = words.select("word").where(F.length("word") >= least_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def open_halves(words: DataFrame) -> DataFrame:
    """The first meetings of each word: (word, n, size, low, high).

    ``size`` is the length of a pair's shorter word, so a word takes part with its own length and
    with one less.  The words differ first at one of the places from ``low`` up to ``high``.
    """
    sized = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
    return halve(sized.select("*", F.lit(0).alias("low"), F.col("size").alias("high")))


def halve(parts: DataFrame) -> DataFrame:
    """Replace each open middle by its two halves."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
    return parts.select("word", "n", "size", F.inline(halves)).where("low < high")


def meetings(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """(size, low, high, members) of all words that share what lies before and behind an open middle.

    Crowded meetings are parted by halving their middle until a single letter is open, where the
    alphabet bounds them.  Words that are alone are left out."""
    behind = F.col("size") - F.col("high")
    around = F.concat(F.substring("word", F.lit(1), F.col("low")), F.substring("word", F.length("word") - behind + 1, behind))
    key = ["size", "low", "high", "around"]
    parts, settled = open_halves(words), None
    while True:
        parts = parts.withColumn("around", around)
        wide = (F.col("high") - F.col("low") > 1) & ((F.col("count") > most_words) | ((F.col("count") > 1) & (F.col("high") - F.col("low") > LONGEST_MIDDLE)))
        crowded = reliable_checkpoint(parts.groupBy(*key).count().where(wide).drop("count"))
        done = crowded.isEmpty()
        calm = parts if done else parts.join(crowded, key, "left_anti")
        settled = calm if settled is None else settled.unionByName(calm)
        if done:
            break
        parts = reliable_checkpoint(halve(parts.join(crowded, key, "left_semi")))
    return settled.groupBy(*key).agg(F.collect_list(F.struct("word", "n")).alias("members")).where(F.size("members") > 1).drop("around")


def best_near_words(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """(word, n_near, best) of the words that have near ones; ``best`` is (-n, word)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acceptor = Acceptor()
        for batch in batches:
            sizes, lows, highs = (batch.column(name).to_pylist() for name in ("size", "low", "high"))
            for size, low, high, names, counts in zip(sizes, lows, highs, batch.column("words"), batch.column("counts")):
                if len(acceptor.moves) + len(acceptor.shared) > 200_000:
                    acceptor = Acceptor()
                found = near_words(names.as_py(), counts.as_py(), size, low, high, acceptor)
                if found:
                    n_near, best_n, best = zip(*found.values())
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n_near, pa.int64()), pa.array(best_n, pa.int64()), pa.array(best)], ["word", "n_near", "best_n", "best"])

    lists = meetings(words, most_words).select("size", "low", "high", F.col("members.word").alias("words"), F.col("members.n").alias("counts"))
    found = lists.mapInArrow(compare, "word string, n_near bigint, best_n bigint, best string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where the forms of forms end.  The way that is known doubles in
    every round, and as each form is at least twice as frequent as its word, few rounds do."""
    state = LoopTable(forms.sparkSession)
    roots = state.write(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = roots.join(further, "root", "left")
        if ahead.where("next is not null").isEmpty():
            return roots
        roots = state.write(ahead.select("word", F.coalesce("next", "root").alias("root")))


def group_spellings(words: DataFrame, least_length: int = 5, least_count: int = 3, lead: float = 2.0, most_words: int = MOST_WORDS) -> DataFrame:
    """Variants of the words in column ``word`` (one row per occurrence): (word, form, root, n, n_near, form_n).

    Words with at least ``least_length`` code points and ``least_count`` occurrences count.  Two are near
    if they differ by one inserted, deleted or replaced code point.  A word's form is its most frequent
    near word (on a tie the first in code-point order) if that is ``lead`` times as frequent or more;
    its root is where the forms of forms end, the word itself if it has no form.  Null and empty
    words are left out; an empty table gives no rows.
    """
    counted = reliable_checkpoint(count_words(words, least_length, least_count))
    near = counted.join(best_near_words(counted, most_words), "word", "left")
    led = -F.col("best.n") >= F.lit(lead) * F.col("n")
    near = reliable_checkpoint(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("best.word")).alias("form"), F.when(led, -F.col("best.n")).alias("form_n")))
    roots = follow_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_spellings(text_words(Tables(spark, folder).documents))
