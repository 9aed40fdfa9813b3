"""Extract the main text of web pages with a conditional random field (CRF) over each page's DOM tree.

Each node is labelled as content or boilerplate. Its features define a 2 x 2 potential over its parent's
label and its own, so the model can learn that a paragraph inherits its parent's label, that an article
starts content and that a comment section ends it. Sum-product belief propagation, with one upward and
one downward pass, computes each node's exact marginal for both training and extraction.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import map_texts, to_python_strings, text_or_empty
from airledger.llm.page_trees import N_FEATURES, Forest, parse_pages

_STEPS, _STEP_SIZE, _PENALTY = 120, 0.15, 0.05


def compute_log_potentials(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return log-potentials indexed by node, parent label and node label.

    Wrapper nodes are forced to inherit their parent's label, so deep nesting does not dilute it.
    """
    weight_sums = [
        np.bincount(forest.feature_nodes, row[forest.features], len(forest.parent))
        for row in weights
    ]
    log_potentials = np.column_stack(weight_sums).reshape(-1, 2, 2)
    log_potentials[forest.wrappers] = [[0, -np.inf], [-np.inf, 0]]
    return log_potentials


def compute_marginals(forest: Forest, log_potentials: np.ndarray) -> np.ndarray:
    """Return each node's joint marginal over (parent label, node label). Roots have a virtual non-content parent."""
    parent = forest.parent
    child_messages = np.zeros((len(log_potentials), 2))
    probs = np.empty_like(log_potentials)
    for level in forest.levels[::-1]:
        joint = log_potentials[level] + child_messages[level, None, :]
        message = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
        probs[level] = np.exp(joint - message[:, :, None])
        if level is not forest.levels[0]:
            np.add.at(
                child_messages[:, 1], parent[level], message[:, 1] - message[:, 0]
            )
    belief = np.zeros((len(log_potentials) + 1, 2))
    belief[-1, 0] = 1
    for level in forest.levels:
        probs[level] *= belief[parent[level], :, None]
        belief[level] = probs[level, 0] + probs[level, 1]
    return probs


def train(pages: Sequence[str]) -> np.ndarray:
    """Fit weights that maximise the likelihood of the page labels, using Adam with L2 regularisation."""
    if not pages:
        raise ValueError("there is no labelled page to learn from")
    forest = parse_pages(pages)
    targets = np.zeros((len(forest.parent), 4))
    targets[
        np.arange(len(targets)),
        2 * np.append(forest.labels, 0)[forest.parent] + forest.labels,
    ] = 1
    weights, first_moment, second_moment = np.zeros((3, 4, N_FEATURES))
    for step in range(1, _STEPS + 1):
        errors = (
            compute_marginals(forest, compute_log_potentials(forest, weights)).reshape(
                -1, 4
            )
            - targets
        ).T.copy()
        gradient = np.array(
            [
                np.bincount(forest.features, row[forest.feature_nodes], N_FEATURES)
                for row in errors
            ]
        )
        gradient += _PENALTY * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            _STEP_SIZE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    return weights


def fit(labelled_pages: DataFrame, max_pages: int = 2000) -> np.ndarray:
    """Train on the driver, using a sample of at most ``max_pages`` pages from the ``html`` column.

    Pages are labelled with ``data-main="1"`` on the elements that contain the main text, and
    ``data-main="0"`` on any nested elements that should be excluded.
    """
    pages = (
        labelled_pages.select(text_or_empty("html").alias("html"))
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    return train(to_python_strings(pages.toArrow()["html"]))


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Remove ``spans`` from ``text``. Spans must be sorted by start offset and may overlap."""
    pieces, offset = [], 0
    for start, end in spans:
        pieces.append(text[offset:start])
        offset = max(offset, end)
    return "".join(pieces) + text[offset:]


def extract_main_texts(pages: Sequence[str], weights: np.ndarray) -> list[str]:
    """Return each page's predicted content blocks joined by spaces, with boilerplate spans removed."""
    forest = parse_pages(pages)
    is_content = (
        compute_marginals(forest, compute_log_potentials(forest, weights))[:, :, 1].sum(
            axis=1
        )
        > 0.5
    )
    blocks = [[] for _ in pages]
    boilerplate_spans = defaultdict(list)
    for node, span in forest.spans.items():
        if not is_content[node]:
            boilerplate_spans[forest.parent[node]].append(span)
    for node, page in zip(
        np.flatnonzero(is_content).tolist(),
        forest.page[is_content].tolist(),
        strict=True,
    ):
        blocks[page].append(_remove_spans(forest.texts[node], boilerplate_spans[node]))
    return [" ".join(" ".join(texts).split()) for texts in blocks]


def extract(
    pages: DataFrame,
    weights: np.ndarray,
    keep_columns: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return ``keep_columns`` plus the main ``text`` extracted from each row's full ``html`` and its ``n_chars``.

    Character references are decoded and whitespace is collapsed to single spaces. Null or empty pages,
    and pages without content, produce an empty string. Duplicate rows are preserved, and empty input
    produces empty output. A kept column named ``text`` or ``n_chars`` is replaced. No shuffle is required.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(weights)

    def extract_batch(html_batch: pa.Array) -> list:
        texts = extract_main_texts(
            to_python_strings(html_batch), broadcast_weights.value
        )
        return [texts, list(map(len, texts))]

    return map_texts(
        pages,
        keep_columns,
        [text_or_empty("html")],
        "text string, n_chars long",
        extract_batch,
    )
