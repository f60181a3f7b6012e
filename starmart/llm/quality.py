"""Quality rules whose cutoffs adapt to each language and source.

A fixed cutoff that suits English news drops half of a forum or a table-heavy site. Here every
metric of a text is summarised by a quantile sketch per language and source. The sketches are
mergeable: tasks build partial ones, the shuffle carries one small sketch per group and task, and a
group with a third of all rows costs no more than a small one. From the quartiles of its own group
each metric gets an upper fence, ``q75 + spread * max(q75 - q25, floor)``, and a text beyond any
fence is rejected. Fences lie outside the bulk of every group, so a group of uniformly clean texts
loses nothing.

A group of few texts, or one with much junk, would fence itself in with its junk. The same sketches are
therefore merged into those of each language and of the whole table, and a fence lies beyond the wider
level's by no more than the group's lower quartile does. That quartile moves if the whole group is
unlike the others, but not with junk in up to three quarters of it, and counts by the group's size.

Only DataFrame functions run; the texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import BLANK, read_table, stored

#: Characters that mark up menus, tables and code rather than prose.
SYMBOLS = r"[#*$%&|<>]"
#: Words of a repetition window.
WINDOW = 3
#: Fixed floor under every text: fewer words, or more than this share of repeated words, fail.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Metrics with adaptive fences, and the least interquartile range each is taken to have.
FENCED = {"symbol_share": 0.01, "duplicate_line_share": 0.12, "repeated_share": 0.1, "shout_share": 0.03, "word_length": 0.5}

#: Texts at which a group's own lower quartile counts as much as the wider level's.
TRUSTED = 20


def _possible_repeats() -> Column:
    """Positions of ``__windows`` whose hash may occur twice, with the hash.

    The position replaces the hash's low bits, so that one sort of plain numbers brings equal hashes
    together. Two hashes that differ only in those bits pass as well; they are told apart later.
    """
    return F.expr("""
        transform(
            filter(__packed, (x, k) -> shiftright(x, __bits) = shiftright(get(__packed, k - 1), __bits)
                                    OR shiftright(x, __bits) = shiftright(get(__packed, k + 1), __bits)),
            x -> named_struct('h', get(__windows, int(x & (shiftleft(1L, __bits) - 1))),
                              'i', int(x & (shiftleft(1L, __bits) - 1))))""")


def _repeated_words() -> Column:
    """Words inside windows that occur at least twice: the length of the union of those windows."""
    return F.expr(f"""
        aggregate(
            array_sort(transform(
                filter(__ranked, (x, k) -> x.h = get(__ranked, k - 1).h OR x.h = get(__ranked, k + 1).h), x -> x.i)),
            named_struct('total', 0L, 'upto', 0),
            (a, i) -> named_struct('total', a.total + i + {WINDOW} - greatest(i, a.upto), 'upto', i + {WINDOW}),
            a -> a.total)""")


def text_metrics(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id", "lang", "source")) -> DataFrame:
    """``keep`` and the metrics of each whole text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_upper`` (ASCII capitals). A null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, BLANK + "+"), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(*keep, body.alias("__body"), words.alias("__words"), lines.alias("__lines"))
    measured = split.select(
        *keep,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count("__body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("__body", F.lit("[A-Z]")).cast("long").alias("n_upper"),
        F.size("__lines").alias("n_lines"),
        F.expr(f"""CASE WHEN size(__words) > {WINDOW} THEN
            transform(sequence(0, size(__words) - {WINDOW}), i -> xxhash64({", ".join(f"get(__words, i + {k})" for k in range(WINDOW))}))
            END""").alias("__windows"),
    )
    # most texts repeat no window, which comparing sizes tells without a sort
    packed = F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"),
        F.sort_array(F.expr("transform(__windows, (h, i) -> shiftleft(shiftright(h, __bits), __bits) | i)")),
    )
    repeated = (
        measured.withColumn("__bits", F.length(F.bin(F.size("__windows"))))
        .withColumn("__packed", packed)
        .withColumn("__ranked", F.when(F.col("__packed").isNotNull(), F.sort_array(_possible_repeats())))
        .withColumn("n_repeat_words", F.when(F.col("__ranked").isNotNull(), _repeated_words()).otherwise(F.lit(0)).cast("long"))
    )
    return repeated.drop("__windows", "__bits", "__packed", "__ranked")


def _shares(metrics: DataFrame) -> dict[str, Column]:
    per = lambda count, total: F.col(count) / F.greatest(F.col(total), F.lit(1))
    return {
        "symbol_share": per("n_symbols", "word_chars"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "repeated_share": per("n_repeat_words", "n_words"),
        "shout_share": per("n_upper", "word_chars"),
        "word_length": per("word_chars", "n_words"),
    }


def _fences(sketches: DataFrame, groups: Sequence[str], spread: float) -> DataFrame:
    """Size, lower quartiles and upper fences of each group by its own texts alone."""
    quantile = lambda name, rank: F.expr(f"kll_sketch_get_quantile_double({name}, {rank}D)")
    low = {name: quantile(name, 0.25) for name in FENCED}
    high = {name: quantile(name, 0.75) for name in FENCED}
    return sketches.select(
        *[F.col(g).alias(f"__{g}") for g in groups], "__n", *[low[n].alias(f"low_{n}") for n in FENCED],
        *[(high[n] + spread * F.greatest(F.lit(floor), high[n] - low[n])).alias(f"max_{n}") for n, floor in FENCED.items()],
    )


def adaptive_fences(metrics: DataFrame, groups: Sequence[str], spread: float) -> DataFrame:
    """One row per group with an upper fence for each metric, from merged quantile sketches of the
    texts that pass the fixed floor. Null group values form groups of their own.

    Each of ``groups`` divides the groups of those before it, whose fences bound the narrower ones."""
    sound = metrics.where(~F.col("base_failed"))
    values = [F.kll_sketch_agg_double(c.cast("double")).alias(n) for n, c in _shares(metrics).items()]
    levels = [stored(sound.groupBy(*groups).agg(F.count("*").alias("__n"), *values))]
    for k in reversed(range(len(groups))):
        merged = [F.kll_merge_agg_double(n).alias(n) for n in FENCED]
        levels.append(levels[-1].groupBy(*groups[:k]).agg(F.sum("__n").alias("__n"), *merged))
    fences = _fences(levels.pop(), [], spread)
    for k in range(1, len(groups) + 1):
        own, wide = _fences(levels.pop(), groups[:k], spread).alias("own"), fences.alias("wide")
        on = F.lit(True)
        for g in groups[: k - 1]:
            on = on & F.col(f"own.__{g}").eqNullSafe(F.col(f"wide.__{g}"))
        trust = F.col("own.__n") / (F.col("own.__n") + TRUSTED)
        shift = {n: trust * (F.col(f"own.low_{n}") - F.col(f"wide.low_{n}")) for n in FENCED}
        fences = own.join(wide, on).select(
            *[F.col(f"own.__{g}") for g in groups[:k]], "own.__n", *[(F.col(f"wide.low_{n}") + shift[n]).alias(f"low_{n}") for n in FENCED],
            *[F.least(f"own.max_{n}", F.col(f"wide.max_{n}") + F.greatest(F.lit(0.0), shift[n])).alias(f"max_{n}") for n in FENCED],
        )
    return fences.select(*[f"__{g}" for g in groups], *[f"max_{n}" for n in FENCED])


def judge_quality(
    docs: DataFrame, text: str = "text", key: str = "doc_id", groups: Sequence[str] = ("lang", "source"), spread: float = 4.0
) -> DataFrame:
    """``key``, ``groups``, the metrics, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``base_failed`` marks texts under the fixed floor (null and empty ones among them); ``kept`` is
    false for these and for texts beyond a fence of their group. Repeated rows are each judged,
    other columns are ignored, and an empty table gives an empty result.
    """
    metrics = text_metrics(docs, text, [key, *groups]).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    metrics = stored(metrics)  # a few numbers per text, read by the sketches and by the join
    fences = adaptive_fences(metrics, groups, spread)
    same_group = [metrics[g].eqNullSafe(fences[f"__{g}"]) for g in groups]
    on = same_group[0]
    for condition in same_group[1:]:
        on = on & condition
    within = F.lit(True)
    for name, value in _shares(metrics).items():
        within = within & (value <= F.col(f"max_{name}"))
    return metrics.join(fences, on, "left").select(
        *metrics.columns, (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict and metrics of every document."""
    judged = judge_quality(read_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source"
    )
