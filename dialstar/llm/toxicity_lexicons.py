"""Learn which words and stems indicate toxicity from labelled texts.

A lexicon overfits the texts it was learned from, so one is learned per *view* of the training
data: one view for each fold, which excludes that fold, and a final view that includes all folds.
"""

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    log,
    try_divide,
    when,
    zeroifnull,
)

from dialstar.llm.toxicity_features import Lexicons, TokenizedTexts
from dialstar.llm.workers import map_batches, slice_by_size

# Maximum size of the learned lexicons. Terms are ranked by log-likelihood ratio.
MAX_TERMS = 20_000
MIN_TOXIC_TEXTS = 2

_VOTE_KEY = ["view", "term"]


def learn_lexicons(
    examples: DataFrame, label_counts: np.ndarray, listed_words: Collection[str]
) -> list[Lexicons]:
    """Learn the lexicons for each view from rows with ``text``, ``label`` and ``fold`` columns.

    ``label_counts`` holds the clean and toxic row counts for each fold.
    """
    num_views = len(label_counts) + 1
    candidates = _find_associated_terms(examples, label_counts)
    terms = candidates["term"].combine_chunks()
    evidence, log_odds = (
        pc.list_flatten(candidates[name]).to_numpy().reshape(-1, num_views)
        for name in ("evidence", "odds")
    )
    toxic_texts = examples.filter(col("label") == 1).select("text", "fold")
    votes = map_batches(
        toxic_texts,
        partial(_vote_for_top_terms, terms, evidence),
        "view long, term string",
    )
    vote_counts = votes.groupBy(*_VOTE_KEY).count()
    core_terms = vote_counts.filter(col("count") >= MIN_TOXIC_TEXTS).collect()

    def build_lexicons(view: int) -> Lexicons:
        mask = evidence[:, view] > 0
        associated = dict(
            zip(terms.filter(mask).to_pylist(), log_odds[mask, view].tolist())
        )
        return Lexicons(
            listed_words,
            associated,
            sorted(row.term for row in core_terms if row.view == view),
        )

    return [build_lexicons(view) for view in range(num_views)]


def _find_associated_terms(examples: DataFrame, label_counts: np.ndarray) -> pa.Table:
    """Find terms that occur mostly in toxic texts, with ``evidence`` and log ``odds`` per view."""
    folds = len(label_counts)
    term_counts = map_batches(
        examples, partial(_count_terms, folds), "term string, texts array<long>"
    )
    totals = term_counts.groupBy("term").agg(
        array(*(F.sum(col("texts")[i]) for i in range(2 * folds))).alias("texts")
    )
    evidence, log_odds = [], []
    for view in range(folds + 1):
        train_folds = [fold for fold in range(folds) if fold != view]
        n_clean, n_toxic = (
            sum(col("texts")[2 * fold + label] for fold in train_folds)
            for label in (0, 1)
        )
        total_clean, total_toxic = (label_counts[train_folds].sum(axis=0) + 1).tolist()
        evidence.append(
            _log_likelihood_ratio(
                n_toxic, n_clean, total_toxic / (total_clean + total_toxic)
            )
        )
        log_odds.append(log((n_toxic + 1) / (n_clean + 1)))
    scored = totals.select(
        "term", array(evidence).alias("evidence"), array(log_odds).alias("odds")
    )
    max_evidence = array_max("evidence")
    return (
        scored.filter(max_evidence > 0)
        .orderBy(max_evidence.desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )


def _log_likelihood_ratio(n_toxic: Column, n_clean: Column, base_rate: float) -> Column:
    """Return a term's log-likelihood ratio against the base rate, or 0 if not clearly toxic."""
    rate = try_divide(n_toxic, n_toxic + n_clean)
    clean_contribution = zeroifnull(n_clean * log((1 - rate) / (1 - base_rate)))
    llr = n_toxic * log(rate / base_rate) + clean_contribution
    return when(
        (n_toxic >= MIN_TOXIC_TEXTS) & (rate >= (1 + base_rate) / 2), llr
    ).otherwise(0.0)


def _count_terms(
    folds: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each term's document frequency by fold and label."""
    for rows in (
        batch[part] for batch in batches for part in slice_by_size(batch["text"])
    ):
        text_ids, term_ids, terms = TokenizedTexts(rows["text"]).distinct_terms()
        bins = 2 * rows["fold"].to_numpy() + rows["label"].to_numpy()
        counts = np.bincount(
            term_ids * 2 * folds + bins[text_ids], minlength=len(terms) * 2 * folds
        )
        offsets = np.arange(len(terms) + 1, dtype=np.int32) * 2 * folds
        yield pa.record_batch(
            {"term": terms, "texts": pa.ListArray.from_arrays(offsets, counts)}
        )


def _vote_for_top_terms(
    candidates: pa.Array, evidence: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a vote for each toxic text's highest-evidence term in every view that includes the text.

    Rare, harmless words in a heavily duplicated toxic text also look toxic, but receive no votes.
    """
    for rows in (
        batch[part] for batch in batches for part in slice_by_size(batch["text"])
    ):
        text_ids, term_ids, terms = TokenizedTexts(rows["text"]).distinct_terms()
        candidate_ids = (
            pc.index_in(terms, candidates).fill_null(-1).to_numpy()[term_ids]
        )
        text_ids = text_ids[candidate_ids >= 0]
        candidate_ids = candidate_ids[candidate_ids >= 0]
        for view, scores in enumerate(evidence.T):
            is_eligible = (rows["fold"].to_numpy()[text_ids] != view) & (
                scores[candidate_ids] > 0
            )
            eligible_texts = text_ids[is_eligible]
            eligible_terms = candidate_ids[is_eligible]
            order = np.lexsort((eligible_terms, -scores[eligible_terms]))
            votes = eligible_terms[order][
                np.unique(eligible_texts[order], return_index=True)[1]
            ]
            yield pa.record_batch(
                [np.full(len(votes), view), candidates.take(votes)], _VOTE_KEY
            )
