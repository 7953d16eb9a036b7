"""Score documents by gated attention over their passages (Ilse, Tomczak and Welling, 2018).

Labels exist only at the document level. A small network encodes each passage, gated attention learns a weight for
it, and the document is scored from the weighted mean of the encodings. A few bad passages can therefore determine
the score of a long document.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from areashift.functions.sql import aliased_exprs, quoted
from areashift.llm import arrays
from areashift.llm.tables import select_with_doc_key, unpack_row, pack_row
from areashift.operators.ordering import keep_first
from areashift.sources import files

Layers = dict[str, np.ndarray]
# One document in multiple-instance learning: a feature matrix with one row per passage, and the document's label.
Bag = tuple[np.ndarray, float]

_BYTE_VALUES = 256
_NUM_SHAPE_FEATURES = 5
NUM_FEATURES = _BYTE_VALUES + _NUM_SHAPE_FEATURES
_MIN_STD = 0.05
_ADAM_BETAS = (0.9, 0.999)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_documents`` and ``max_passages`` cap the random sample of whole documents."""

    max_documents: int = 6000
    max_passages: int = 60_000
    passage_words: int = 64
    hidden: int = 32
    gates: int = 16
    steps: int = 1200
    batch_documents: int = 32
    learning_rate: float = 0.005
    weight_decay: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class AttentionModel:
    passage_words: int
    centre: np.ndarray
    deviation: np.ndarray
    layers: Layers

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``attention``, the weight of each passage in order.

        The score depends only on the text, which is never truncated. A null or blank text is treated as one empty
        passage. Rows are scored independently, regardless of id. Existing columns with these names are overwritten.
        """

        def score_batch(texts: pa.Array) -> pa.StructArray:
            features, counts = extract_passage_features(texts, self.passage_words)
            outputs = forward(
                self.layers, (features - self.centre) / self.deviation, counts
            )
            return arrays.make_struct_array(
                score=outputs["score"],
                attention=arrays.make_list_array(outputs["attention"], counts),
            )

        score_udf = arrays.batched_text_udf(
            score_batch, "score double, attention array<double>"
        )
        scored_df = docs.select(
            pack_row(), score_udf(col("text").cast("string")).alias("result")
        )
        return unpack_row(scored_df.select("_row", "result.*"), "score", "attention")

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AttentionModel":
        return cls.from_lists(files.read_json(spark, path))

    @classmethod
    def from_lists(cls, state: dict) -> "AttentionModel":
        layers = {name: np.array(values) for name, values in state["layers"].items()}
        return cls(
            state["passage_words"],
            np.array(state["centre"]),
            np.array(state["deviation"]),
            layers,
        )


def fit_attention_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Fit a model that predicts a label between 0 and 1, joining ``docs`` to ``labels`` on ``doc_id``.

    Feature extraction is distributed, and the network is trained in a single task. Null ids and null labels are
    dropped. Duplicate ids are reduced to their mean label and first document. With no training examples, the model
    scores every document 0.5. The result does not depend on how the input is partitioned.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        features, counts = extract_passage_features(texts, training.passage_words)
        offsets = arrays.lengths_to_offsets(counts) * NUM_FEATURES * np.float16().nbytes
        return pa.array(
            arrays.slice_bytes(
                features.astype(np.float16).tobytes(), offsets[:-1], offsets[1:]
            ),
            pa.binary(),
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        bags = (
            (
                np.frombuffer(row["features"], np.float16).reshape(-1, NUM_FEATURES),
                row["target"],
            )
            for row in rows
        )
        model = train(list(take_within_budget(bags, training.max_passages)), training)
        yield pa.record_batch(
            {"model": [json.dumps(asdict(model), default=np.ndarray.tolist)]}
        )

    features_col = arrays.batched_text_udf(featurize, "binary")(
        col("text").cast("string")
    )
    sample_df = sample_examples(docs, labels, label_col, training).select(
        "lot", "target", features_col.alias("features")
    )
    model_rows = (
        sample_df.repartition(1)
        .sortWithinPartitions("lot")
        .mapInArrow(fit_partition, "model string")
        .collect()
    )
    return (
        AttentionModel.from_lists(json.loads(model_rows[0].model))
        if model_rows
        else train([], training)
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, training: TrainingConfig
) -> DataFrame:
    """Sample ``text`` and ``target`` for up to ``max_documents`` labelled documents, by lowest id hash (``lot``)."""
    valid_labels = labels.selectExpr(
        "doc_id", f"double({quoted(label_col)}) AS target"
    ).filter("target BETWEEN 0 AND 1")
    examples = (
        valid_labels.groupBy("doc_id")
        .agg(
            *aliased_exprs(
                target="avg(target)", lot=f"xxhash64(doc_id, {training.seed})"
            )
        )
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_df = broadcast(examples.orderBy("lot").limit(training.max_documents))
    return keep_first(
        select_with_doc_key(docs, "doc_id", "text").join(sampled_df, "doc_id"),
        ["doc_id"],
        ["_tie"],
    )


def take_within_budget(bags: Iterable[Bag], max_passages: int) -> Iterator[Bag]:
    """Yield documents in order, skipping any that would push the total passage count above ``max_passages``."""
    for passages, target in bags:
        if len(passages) <= max_passages:
            max_passages -= len(passages)
            yield passages, target


def train(bags: Sequence[Bag], training: TrainingConfig) -> AttentionModel:
    """Minimise the cross-entropy loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    layers = init_layers(rng, training.hidden, training.gates)
    if not bags:
        return AttentionModel(
            training.passage_words,
            np.zeros(NUM_FEATURES),
            np.ones(NUM_FEATURES),
            layers,
        )

    features = np.concatenate([passages for passages, _ in bags], dtype=np.float32)
    counts, targets = map(
        np.array, zip(*((len(passages), target) for passages, target in bags))
    )
    mean = features.mean(axis=0, dtype=float)
    std = np.maximum(features.std(axis=0), _MIN_STD)
    offsets = arrays.lengths_to_offsets(counts)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(layer) for name, layer in layers.items()}
        for _ in _ADAM_BETAS
    )
    beta1, beta2 = _ADAM_BETAS
    for step in range(1, training.steps + 1):
        batch = rng.choice(
            len(bags), min(training.batch_documents, len(bags)), replace=False
        )
        inputs = (
            features[arrays.concat_ranges(offsets[batch], counts[batch])] - mean
        ) / std
        lr = training.learning_rate * (1 - (step - 1) / training.steps)
        for name, gradient in compute_gradients(
            layers, inputs, counts[batch], targets[batch]
        ).items():
            gradient = gradient + training.weight_decay * layers[name]
            exp_avg[name] += (1 - beta1) * (gradient - exp_avg[name])
            exp_avg_sq[name] += (1 - beta2) * (gradient**2 - exp_avg_sq[name])
            layers[name] -= (
                lr
                * exp_avg[name]
                / (1 - beta1**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - beta2**step)) + 1e-8)
            )
    return AttentionModel(training.passage_words, mean, std, layers)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most ``passage_words`` words. The features are the square roots of
    the byte frequencies; the logs of the word count and mean word length; and the fractions of words that are
    distinct, that equal the previous word, and that belong to a trigram repeated in the text.
    """
    words = arrays.TokenizedTexts(texts)
    counts = np.maximum(-(-words.counts // passage_words), 1)
    passage_offsets = arrays.lengths_to_offsets(counts)
    positions = np.arange(len(words)) - words.bounds[words.owners]
    passage_ids = (
        passage_offsets[words.owners]
        + positions * counts[words.owners] // words.counts[words.owners]
    )

    def sum_per_passage(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(passage_ids, weights, passage_offsets[-1])

    data, byte_offsets = words.spaced
    bin_indices = np.repeat(
        passage_ids * _BYTE_VALUES, np.diff(byte_offsets)
    ) + np.frombuffer(data, np.uint8)
    histograms = np.bincount(
        bin_indices, minlength=passage_offsets[-1] * _BYTE_VALUES
    ).reshape(-1, _BYTE_VALUES)
    word_counts = np.maximum(sum_per_passage(), 1)
    byte_counts = np.maximum(histograms.sum(axis=1), 1)
    word_keys = np.sort(passage_ids << 32 | words.ids)
    shape_features = [
        np.log(word_counts),
        np.log(byte_counts / word_counts),
        np.bincount(
            word_keys[arrays.run_bounds(word_keys)[0]] >> 32,
            minlength=passage_offsets[-1],
        )
        / word_counts,
        sum_per_passage((words.ids == np.roll(words.ids, 1)) & (positions > 0))
        / word_counts,
        sum_per_passage(words.in_repeated_window(3)) / word_counts,
    ]
    return (
        np.column_stack([np.sqrt(histograms / byte_counts[:, None]), *shape_features]),
        counts,
    )


def init_layers(rng: np.random.Generator, hidden_dim: int, gate_dim: int) -> Layers:
    shapes = {
        "encoder": (NUM_FEATURES, hidden_dim),
        "content": (hidden_dim, gate_dim),
        "gate": (hidden_dim, gate_dim),
        "focus": (gate_dim,),
    }
    zero_init_sizes = {
        "encoder_bias": hidden_dim,
        "content_bias": gate_dim,
        "gate_bias": gate_dim,
        "output": hidden_dim,
        "output_bias": 1,
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {name: np.zeros(size) for name, size in zero_init_sizes.items()}


def forward(layers: Layers, features: np.ndarray, counts: np.ndarray) -> Layers:
    """Run the forward pass and return the activations. ``counts`` is the number of passages in each document."""
    doc_starts = arrays.lengths_to_offsets(counts)[:-1]
    encoded = np.tanh(features @ layers["encoder"] + layers["encoder_bias"])
    content = np.tanh(encoded @ layers["content"] + layers["content_bias"])
    gate = _sigmoid(encoded @ layers["gate"] + layers["gate_bias"])
    attn_logits = (content * gate) @ layers["focus"]
    weights = np.exp(
        attn_logits - np.repeat(np.maximum.reduceat(attn_logits, doc_starts), counts)
    )
    attention = weights / np.repeat(np.add.reduceat(weights, doc_starts), counts)
    pooled = np.add.reduceat(attention[:, None] * encoded, doc_starts)
    score = _sigmoid(pooled @ layers["output"] + layers["output_bias"])
    return dict(
        encoded=encoded,
        content=content,
        gate=gate,
        attention=attention,
        pooled=pooled,
        score=score,
    )


def compute_gradients(
    layers: Layers, features: np.ndarray, counts: np.ndarray, targets: np.ndarray
) -> Layers:
    """Return the gradient of the mean cross-entropy loss with respect to each layer."""
    encoded, content, gate, attention, pooled, score = forward(
        layers, features, counts
    ).values()
    d_logit = (score - targets) / len(targets)
    d_passage_logit = np.repeat(d_logit, counts) * attention
    d_attn_logits = d_passage_logit * (
        (encoded - np.repeat(pooled, counts, axis=0)) @ layers["output"]
    )
    d_product = np.outer(d_attn_logits, layers["focus"])
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = (
        np.outer(d_passage_logit, layers["output"])
        + d_content @ layers["content"].T
        + d_gate @ layers["gate"].T
    )
    d_encoder = d_encoded * (1 - encoded**2)
    return {
        "encoder": features.T @ d_encoder,
        "encoder_bias": d_encoder.sum(axis=0),
        "content": encoded.T @ d_content,
        "content_bias": d_content.sum(axis=0),
        "gate": encoded.T @ d_gate,
        "gate_bias": d_gate.sum(axis=0),
        "focus": (content * gate).T @ d_attn_logits,
        "output": pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
