"""Quality rules: a threshold table compiled into one Spark projection.

Each rule bounds one ratio of a text (length, symbols, stop words, capitals,
lines, repetition). :func:`verdicts` measures every text once and tests all
rules in one ``select``; there is no user function, shuffle or collect.

Defined cases: a null, empty or blank text has no words and fails the length
rule; ratios over zero words or lines count as 0; texts mostly in another script
than the Latin one have no stop-word ratio and pass that rule; repeated rows are judged one
by one; other columns of the input are never read and may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulo.llm.texts import WORD_START, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = "#*$%&|<>"

# Letters and vowel signs of other scripts than the Latin one.
OTHER_LETTERS = r"[\p{L}\p{M}&&[^\p{IsLatin}\p{IsInherited}]]"

# Letters of scripts that put no spaces between words.
UNSPACED_LETTERS = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

# The most frequent function words of languages in Latin script: English, German, Spanish and French,
# then Italian, Portuguese, Dutch, Polish, Czech, Swedish, Danish, Finnish, Hungarian, Romanian, Turkish,
# Indonesian, Vietnamese and Swahili.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht und von zu "
    "con del el en es la las lo los no para por que se su un una y "
    "ce dans du est et il le les ne pas pour qui sur une "
    "che di e è gli i non per sono della "
    "ao com da do em não o os que uma "
    "dat een het niet op te van voor zijn "
    "do jest na nie się w z że "
    "je se si s v že ve "
    "att av det en och som är på "
    "af at er og til ikke har "
    "että ja on ei oli hän myös mutta kun "
    "az egy és hogy nem van "
    "și cu este din care pe "
    "bir bu da de için ile ve "
    "yang dan ini itu untuk dengan dari "
    "các của là và có một không được cho trong "
    "ya wa na kwa ni katika za"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure <= high``; either bound may be absent.

    Texts of fewer than ``from_words`` words are too short for the measure and pass.
    """

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


RULES = (
    Rule("word_length", "mean_word_length", 2.0, 14.0),
    Rule("symbols", "symbols_per_word", high=0.3),
    Rule("exclamations", "exclamations_per_word", high=0.3),
    Rule("capitals", "capitals_per_character", high=0.4),
    Rule("stop_words", "stop_words_per_word", low=0.02, from_words=40),
    Rule("repeated_lines", "repeated_lines_per_line", high=0.5),
)


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def _count_of(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _measured(docs: DataFrame) -> DataFrame:
    """The input row as struct ``row`` and the counts of its text."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    split = rows.select(
        "row",
        words(F.col("row.text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_START)).alias("lines"),
        _count_of(text, f"[{SYMBOLS}]").alias("n_symbols"),
        _count_of(text, "!").alias("n_exclamations"),
        _count_of(text, "[A-Z]").alias("n_capitals"),
        _count_of(text, OTHER_LETTERS).alias("n_other_letters"),
    )
    following = [lambda i, k=k: F.get("words", i + k) for k in range(1, WINDOW)]
    windows = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[at(i) for at in following]),
    )
    counted = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        "n_exclamations",
        "n_capitals",
        "n_other_letters",
        windows.alias("windows"),
    )
    return _with_repeated_words(counted)


def _with_repeated_words(counted: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 5-word windows that occur twice or more.

    Equal windows stand side by side once sorted; the words they cover are the
    gaps between their start positions, at most one window long each.
    """
    kept = [c for c in counted.columns if c != "windows"]
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    located = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = counted.select(*kept, F.when(repeats, located).alias("located"))
    twins = F.filter(
        "located",
        lambda x, k: (x["h"] == F.get("located", k - 1)["h"]) | (x["h"] == F.get("located", k + 1)["h"]),
    )
    starts = ordered.select(*kept, F.sort_array(F.transform(twins, lambda x: x["i"])).alias("starts"))
    covered = F.transform(
        "starts", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - at, F.lit(WINDOW)))
    )
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return starts.select(*kept, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def _compiled(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a measured text breaks, as one expression."""
    broken = []
    for rule in rules:
        fails = F.lit(False)
        if rule.low is not None:
            fails = fails | (F.col(rule.measure) < rule.low)
        if rule.high is not None:
            fails = fails | (F.col(rule.measure) > rule.high)
        broken.append(F.when(fails & (F.col("n_words") >= rule.from_words), F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge every text: its row as struct ``row``, its counts, ``base_failed``, the
    ``broken`` rules and ``kept``."""
    counted = _measured(docs)
    ratios = counted.select(
        "*",
        _ratio("word_chars", "n_words").alias("mean_word_length"),
        _ratio("n_symbols", "n_words").alias("symbols_per_word"),
        _ratio("n_exclamations", "n_words").alias("exclamations_per_word"),
        _ratio("n_capitals", "word_chars").alias("capitals_per_character"),
        F.when(2 * F.col("n_other_letters") <= F.col("word_chars"), _ratio("n_stop_words", "n_words")).alias(
            "stop_words_per_word"
        ),
        _ratio("n_dup_lines", "n_lines").alias("repeated_lines_per_line"),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    judged = ratios.select("*", base_failed.alias("base_failed"), _compiled(rules).alias("broken"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))


def _sound_without_spaces(least: int = 20) -> Column:
    """Whether a judged text in a script without spaces fails only for having few, long words."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    written = (F.col("word_chars") >= least) & (2 * _count_of(text, UNSPACED_LETTERS) > F.col("word_chars"))
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return written & ~repeats & (F.size(F.array_remove("broken", "word_length")) == 0)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows whose text passes every rule, with their columns unchanged.

    Scripts without spaces, such as Chinese, Japanese and Thai, have no words to count: there, 20 characters
    are enough, however long their runs. The numbered rows keep the optimizer from moving the filter
    below the measures, where it would work each of them out again for every rule.
    """
    judged = verdicts(docs, rules).withColumn("number", F.monotonically_increasing_id())
    return judged.filter((F.col("kept") | _sound_without_spaces()) & (F.col("number") >= 0)).select("row.*")
