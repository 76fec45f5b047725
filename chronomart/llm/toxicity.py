"""A toxicity classifier regularised to reduce identity-term bias.

The model is a sparse logistic regression over words and word prefixes, trained with counterfactual logit
pairing (Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019):
each identity term in a labelled sentence is replaced with the other terms in its set, and the squared
logit difference is added to the loss.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when, xxhash64

from chronomart.llm.tables import MaterializedTable
from chronomart.llm.tasks import Batches, map_batches, map_texts, iter_text_slices
from chronomart.llm.words import (
    ALPHANUMERIC,
    Words,
    distinct_per_row,
    fold_case,
    offsets_to_row_indices,
)
from chronomart.sources.scratch import scratch_folder

# Sets of identity terms that are interchangeable in a sentence.
# Each set ends with a neutral term, which anchors the whole set to a neutral score.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
        "local",
    ),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
        "local",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "chinese",
        "hispanic",
        "indian",
        "mexican",
        "white",
        "local",
    ),
    ("autistic", "blind", "deaf", "disabled", "elderly", "female", "male", "local"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "jew", "person"),
    (
        "women",
        "men",
        "girls",
        "boys",
        "gays",
        "lesbians",
        "immigrants",
        "refugees",
        "people",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
        "people",
    ),
    (
        "africans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
        "people",
    ),
)

# Word prefix lengths in bytes. Prefixes let inflected forms share features.
_STEM_BYTES = (4, 5, 6, 7, 8)
# Critical value of the G-test at p = 0.01.
_G_TEST_THRESHOLD = 6.63

TermSets = Sequence[Sequence[str]]


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash of every feature occurrence, per-text offsets into the hashes, and per-text word counts."""
    words = Words(fold_case(texts), ALPHANUMERIC)
    prefixes = words.heads()
    hashes = np.column_stack(
        [words.hashes(), *(prefixes << (64 - 8 * size) for size in _STEM_BYTES)]
    )
    valid_indices = np.flatnonzero(words.lengths[:, None] >= (0, *_STEM_BYTES))
    offsets = np.searchsorted(valid_indices, words.offsets * hashes.shape[1])
    return hashes.ravel()[valid_indices].view(np.int64), offsets, np.diff(words.offsets)


@dataclass(frozen=True)
class _Sparse:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_texts(cls, texts: pa.Array, features: np.ndarray) -> "_Sparse":
        """Build log-scaled feature counts, normalised by length because long texts have more chance matches."""
        hashes, offsets, n_words = _hash_features(texts)
        columns = (
            pc.index_in(hashes, pa.array(features, pa.int64())).fill_null(-1).to_numpy()
        )
        match_indices = np.flatnonzero(columns >= 0)
        n_columns = max(len(features), 1)
        rows = np.searchsorted(offsets, match_indices, side="right") - 1
        flat_indices, counts = np.unique(
            rows * n_columns + columns[match_indices], return_counts=True
        )
        rows, columns = np.divmod(flat_indices, n_columns)
        return cls(
            rows,
            columns,
            np.log2(1 + counts) / np.sqrt(1 + n_words[rows] / 200),
            (len(texts), len(features)),
        )

    @classmethod
    def of_lists(cls, table: pa.Table, n_columns: int) -> "_Sparse":
        columns = table["columns"].combine_chunks()
        values = table["values"].combine_chunks()
        rows = pc.list_parent_indices(columns).to_numpy()
        return cls(
            rows,
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
            (len(table), n_columns),
        )

    def as_lists(self) -> dict[str, pa.ListArray]:
        offsets = np.searchsorted(self.rows, np.arange(self.shape[0] + 1))
        return {
            "columns": pa.ListArray.from_arrays(offsets, self.columns.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, self.values.astype(np.float32)),
        }

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def curvature(self, row_weights: np.ndarray, beside: float = 0) -> np.ndarray:
        """Return a diagonal upper bound on the weighted Gram matrix, given an intercept column of value `beside`."""
        abs_matrix = _Sparse(self.rows, self.columns, np.abs(self.values), self.shape)
        return abs_matrix.transposed_times(
            row_weights * (abs_matrix.times(np.ones(self.shape[1])) + beside)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed features and their weights, small enough to serialise with every task."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                _Sparse.of_texts(texts, self.features).times(self.weights)
                + self.intercept
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (the probability that the full `text` is toxic) and `predicted` (1 if `score` >= 0.5, else 0).

        Null and empty texts get the intercept-only score. Rows are scored independently using only
        `text`, so duplicates get identical results and nulls in other columns have no effect.
        Existing `score` and `predicted` columns are replaced, and empty input produces empty output.
        """
        scored_df = docs.withColumn(
            "score", map_texts(docs, self.probabilities, "double")
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows predicted to be non-toxic, with their columns unchanged."""
        return docs.filter(map_texts(docs, self.probabilities, "double") < 0.5)


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, limit: int, scratch_dir: str
) -> tuple[DataFrame, np.ndarray]:
    """Return up to `limit` labelled texts per class, and the class weights (inverse sampling fractions)."""
    labels_df = labels.selectExpr("doc_id", "int(toxic) as toxic").filter(
        "toxic in (0, 1)"
    )
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels_df = MaterializedTable(
        labels_df.join(docs.select("doc_id").distinct(), "doc_id"), scratch_dir
    ).rows
    counts = dict(labels_df.groupBy("toxic").count().collect())
    clean, toxic = (
        labels_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        MaterializedTable(clean.union(toxic), scratch_dir).for_lookup(), "doc_id"
    )
    sample = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return MaterializedTable(sample, scratch_dir).rows, np.array(
        [max(1, counts.get(label, 0) / limit) for label in (0, 1)]
    )


def _count_features(batches: Batches) -> Batches:
    for batch, texts in iter_text_slices(batches):
        hashes, offsets = distinct_per_row(*_hash_features(texts)[:2])
        features, feature_indices, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_toxic = batch["toxic"].to_numpy()[offsets_to_row_indices(offsets)] == 1
        toxic_counts = np.bincount(feature_indices[is_toxic], minlength=len(features))
        yield pa.record_batch(
            {"feature": features, "toxic": toxic_counts, "clean": counts - toxic_counts}
        )


def _select_features(sample: DataFrame, max_features: int) -> list[int]:
    """Select the features most significantly overrepresented in toxic texts, ranked by G-test statistic."""
    n_toxic, n_clean = sample.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    if not (n_toxic and n_clean):
        return []
    counts = map_batches(
        sample, _count_features, "feature long, toxic long, clean long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    doc_fraction = (toxic + clean) / (n_toxic + n_clean)
    cells = [
        (toxic, n_toxic * doc_fraction),
        (clean, n_clean * doc_fraction),
        (n_toxic - toxic, n_toxic * (1 - doc_fraction)),
        (n_clean - clean, n_clean * (1 - doc_fraction)),
    ]
    g_stat = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    significant_df = counts.filter(
        (toxic * n_clean > clean * n_toxic) & (g_stat >= _G_TEST_THRESHOLD)
    )
    return [
        row.feature
        for row in significant_df.orderBy(g_stat.desc(), "feature")
        .limit(max_features)
        .collect()
    ]


def generate_counterfactuals(text: str, term_sets: TermSets) -> Iterator[list[str]]:
    """For each identity term in each sentence, yield the sentence followed by one variant per other term in its set."""
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        words = re.findall(r"[^\W_]+", sentence)
        for terms in term_sets:
            for term in sorted(set(terms).intersection(words)):
                replacements = [
                    term,
                    *(other_term for other_term in terms if other_term != term),
                ]
                yield [
                    " ".join(replacement if word == term else word for word in words)
                    for replacement in replacements
                ]


def _compute_feature_deltas(
    features: np.ndarray, term_sets: TermSets, batches: Batches
) -> Batches:
    """Yield each counterfactual's feature vector minus that of its original sentence."""
    term_hashes = Words(
        fold_case(pa.array([" ".join(terms) for terms in term_sets], pa.string())),
        ALPHANUMERIC,
    ).hashes()
    for _, texts in iter_text_slices(batches):
        sentences = pc.split_pattern_regex(texts, r"[.!?\n]+").flatten()
        words = Words(fold_case(sentences), ALPHANUMERIC)
        for sentence in sentences.take(
            np.unique(
                offsets_to_row_indices(words.offsets)[
                    np.isin(words.hashes(), term_hashes)
                ]
            )
        ):
            for variants in generate_counterfactuals(sentence.as_py(), term_sets):
                matrix = _Sparse.of_texts(pa.array(variants), features)
                dense = np.zeros(matrix.shape)
                dense[matrix.rows, matrix.columns] = matrix.values
                deltas = (dense[1:] - dense[0]).round(1)
                nonzero_indices = np.nonzero(deltas)
                yield pa.record_batch(
                    _Sparse(
                        *nonzero_indices, deltas[nonzero_indices], deltas.shape
                    ).as_lists()
                )


def _minimise_loss(
    examples: _Sparse,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    deltas: _Sparse,
    penalties: np.ndarray,
    l1: float,
) -> tuple[np.ndarray, float]:
    """Minimise weighted log loss, squared logit deltas and an L1 penalty by accelerated proximal gradient descent.

    Feature weights are constrained to be non-negative because every feature was selected as a toxicity indicator.
    """
    l2 = 0.02 * l1
    hessian_bound = (
        examples.curvature(sample_weights / 4, beside=1)
        + deltas.curvature(2 * penalties)
        + l2
    )
    hessian_bound = np.append(
        hessian_bound,
        sample_weights @ (examples.times(np.ones(examples.shape[1])) + 1) / 4,
    )
    params = lookahead = np.zeros(len(hessian_bound))
    for step in range(1000):
        errors = sample_weights * (
            _sigmoid(examples.times(lookahead) + lookahead[-1]) - labels
        )
        fairness_grad = deltas.transposed_times(2 * penalties * deltas.times(lookahead))
        grad = np.append(
            examples.transposed_times(errors)
            + fairness_grad
            + l1
            + l2 * lookahead[:-1],
            errors.sum(),
        )
        next_params = lookahead - grad / hessian_bound
        next_params[:-1] = next_params[:-1].clip(min=0)
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 1.0,
    l1: float = 0.1,
    max_examples: int = 40_000,
    max_features: int = 2_000,
    identity_terms: TermSets = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on the rows of `docs (doc_id, text)` labelled 0 or 1 in `labels (doc_id, toxic)`.

    Up to `max_examples` labelled rows, at most half that number per class, are sampled by a hash of
    `doc_id` and reweighted to the original class distribution. Feature counting, selection of up to
    `max_features` and counterfactual generation run in Spark; only the resulting bounded matrix is fitted
    on the driver. `fairness` weights a sentence's counterfactual penalty relative to the loss of one text.

    Null IDs and labels are skipped, and null texts are treated as empty. Rows are deduplicated by `doc_id`,
    keeping the maximum text and label. With no labelled texts, the model always predicts non-toxic.
    """
    sparse_schema = "columns array<int>, values array<float>"
    with scratch_folder(docs.sparkSession) as scratch_dir:
        sample, class_weights = _sample_by_class(
            docs, labels, max_examples // 2, scratch_dir
        )
        features = np.array(_select_features(sample, max_features), np.int64)

        def vectorise(batches: Batches) -> Batches:
            for batch, texts in iter_text_slices(batches):
                vectors = _Sparse.of_texts(texts, features).as_lists()
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].cast(pa.int64()),
                        "toxic": batch["toxic"],
                        **vectors,
                    }
                )

        examples = (
            map_batches(sample, vectorise, f"doc_id long, toxic int, {sparse_schema}")
            .toArrow()
            .sort_by("doc_id")
        )
        # Deltas are rounded, so their distinct count is bounded by the number of term pairs, not sentences.
        deltas = map_batches(
            sample,
            partial(_compute_feature_deltas, features, identity_terms),
            sparse_schema,
        )
        deltas = deltas.groupBy("columns", "values").count().toArrow()
    if not len(examples):
        return ToxicityModel(features, np.zeros(0), -np.inf)
    targets = examples["toxic"].to_numpy()
    max_counterfactuals = max((len(terms) - 1 for terms in identity_terms), default=1)
    weights, intercept = _minimise_loss(
        _Sparse.of_lists(examples, len(features)),
        targets,
        class_weights[targets],
        _Sparse.of_lists(deltas, len(features)),
        fairness * deltas["count"].to_numpy() / max_counterfactuals,
        l1,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], intercept)
