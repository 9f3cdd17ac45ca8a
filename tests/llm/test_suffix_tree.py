import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, whitespace_tokenize
from tests.support import assert_same_rows, settings, collect_tuples
from tillworks.llm import queries, suffix_tree
from tillworks.llm.suffix_tree import TreeOptions

END = " "


class ReferenceSuffixTree:
    """Dictionary-based reference model using interpolated distributions and longest-suffix lookup."""

    def __init__(self, texts, options):
        self.options = options
        self.counts = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.counts.items()
        }
        min_count = max(options.min_context_share * self.totals[()], 2)
        candidates = [
            context
            for context, total in self.totals.items()
            if context and total >= min_count
        ]
        divergent_contexts = [
            context
            for context in candidates
            if self.divergence(context) >= options.min_divergence
        ]
        self.retained = {()} | {
            context[start:]
            for context in divergent_contexts
            for start in range(len(context))
        }
        self.dropped = set(candidates) - self.retained

    def steps(self, text):
        depth = self.options.max_depth
        tokens = [END] * depth + whitespace_tokenize(text) + [END]
        return [
            (tuple(tokens[i - depth : i]), tokens[i]) for i in range(depth, len(tokens))
        ]

    def probability(self, context, token, held_out_count=0):
        counts = self.counts[context]
        total = self.totals[context] - held_out_count
        prior = self.options.prior_counts
        if not context:
            return (counts[token] - held_out_count + 0.5) / (
                total + 0.5 * (len(counts) + 1)
            )
        backoff_mass = len(counts) + prior - (held_out_count and counts[token] == 1)
        backoff_prob = self.probability(context[1:], token, held_out_count)
        return (
            max(counts[token] - held_out_count - 1, 0) + backoff_mass * backoff_prob
        ) / (total + prior)

    def divergence(self, context):
        gains = (
            count
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.counts[context].items()
        )
        return sum(gains) / self.totals[context]

    def scores(self, texts):
        steps = [step for text in texts for step in self.steps(text)]
        states = [
            max(
                self.retained & {history[start:] for start in range(len(history) + 1)},
                key=len,
            )
            for history, _ in steps
        ]
        return (
            len(steps),
            sum(self.counts[()][token] > 0 for _, token in steps),
            sum(math.log10(self.probability((), token)) for _, token in steps),
            sum(
                math.log10(self.probability(state, token))
                for state, (_, token) in zip(states, steps)
            ),
        )


def chatter(seed):
    """Generate text in which most words are independent and some depend on the previous one or three words."""
    rng = random.Random(seed)
    phrases = ["a b c D", "x b c e", "q u", *"fghij", f"rare{rng.randrange(400)}"]
    return " ".join(rng.choices(phrases, k=rng.randrange(40)))


def test_scores_match_reference_model(spark, narrow_slices):
    options = TreeOptions(min_context_share=1e-3)
    rows = [*((i, chatter(i)) for i in range(300)), *EDGE_CASE_ROWS[:-1]]
    train_rows = rows[60:]
    eval_rows = [*rows, EDGE_CASE_ROWS[-1]]
    reference = ReferenceSuffixTree([text for _, text, *_ in train_rows], options)
    assert ("a", "b", "c") in reference.retained and ("f", "g") in reference.dropped
    vocabulary = [*reference.counts[()], "unknown"]
    assert sum(
        reference.probability(("a", "b", "c"), token) for token in vocabulary
    ) == pytest.approx(1)

    model = suffix_tree.train(documents(spark, train_rows), options)
    assert (model.train_tokens, model.tree.retained.sum()) == (
        reference.totals[()],
        len(reference.retained),
    )
    doc_ids = {doc_id for doc_id, *_ in eval_rows} - {None}
    expected = [
        (
            doc_id,
            *reference.scores(
                [text for row_doc_id, text, *_ in eval_rows if row_doc_id == doc_id]
            ),
        )
        for doc_id in doc_ids
    ]
    conflicting_columns_df = documents(spark, eval_rows).selectExpr(
        "*", "'mine' AS score", "'mine' AS key"
    )
    assert_same_rows(
        suffix_tree.score(conflicting_columns_df, model).collect(), expected
    )


def test_retains_context_seen_three_times_in_large_corpus(spark):
    rows = [(0, "a b " * 200_000), *((i, "seldom said") for i in (1, 2, 3))]
    reference = ReferenceSuffixTree(
        [text for _, text in rows], TreeOptions(min_context_share=0)
    )
    assert ("seldom",) in reference.retained
    scores_df = suffix_tree.score(
        documents(spark, [(4, "b seldom said")]),
        suffix_tree.train(documents(spark, rows)),
    )
    assert_same_rows(scores_df.collect(), [(4, *reference.scores(["b seldom said"]))])


def test_scores_do_not_depend_on_which_nodes_are_broadcast(spark, narrow_slices):
    options = TreeOptions(broadcast_share=0.05)
    rows = [(i, chatter(i)) for i in range(200)]
    reference = ReferenceSuffixTree([text for _, text in rows[40:]], options)
    model = suffix_tree.train(documents(spark, rows[40:]), options)
    assert 1 < model.tree.retained.sum() < len(reference.retained) / 2
    expected = [(doc_id, *reference.scores([text])) for doc_id, text in rows]
    assert_same_rows(
        suffix_tree.score(documents(spark, rows), model).collect(), expected
    )


def test_contexts_missed_by_sampling_are_counted_exactly(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_MIN_CENSUS_TEXTS", 20)
    rows = [(i, chatter(i) + f" own{i} words{i}" * 4) for i in range(200)]
    reference = ReferenceSuffixTree([text for _, text in rows], TreeOptions())
    model = suffix_tree.train(documents(spark, rows))
    assert 1 < model.tree.retained.sum() < len(reference.retained) / 2
    assert model.train_tokens == reference.totals[()]
    expected = [(doc_id, *reference.scores([text])) for doc_id, text in rows]
    assert_same_rows(
        suffix_tree.score(documents(spark, rows), model).collect(), expected
    )


@pytest.mark.parametrize(
    "options",
    [
        TreeOptions(max_depth=4, broadcast_share=1),
        TreeOptions(max_depth=2, min_divergence=1e-9, broadcast_share=0.1),
    ],
)
def test_rare_node_scores_match_reference_on_boundaries_and_empty_texts(spark, options):
    texts = [
        *map(chatter, range(80)),
        *["", None, "a", "a a a a a"] * 4,
        *["said only twice"] * 2,
    ]
    rows = list(enumerate(texts))
    reference = ReferenceSuffixTree(texts[10:], options)
    model = suffix_tree.train(documents(spark, rows[10:]), options)
    expected = [(doc_id, *reference.scores([text])) for doc_id, text in rows]
    assert_same_rows(
        suffix_tree.score(documents(spark, rows), model).collect(), expected
    )


def test_divergence_threshold_must_be_positive():
    with pytest.raises(ValueError, match="min_divergence"):
        TreeOptions(min_divergence=0)


def test_training_leaves_only_weight_checkpoints(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            suffix_tree.train(documents(spark, [(i, chatter(i)) for i in range(20)]))
    tables = sorted(table.name.rsplit("-", 1)[0] for table in tmp_path.glob("*/*"))
    assert tables == ["frequent-weights", "rare-weights"]


def test_contexts_improve_held_out_log_likelihood(spark, small_tables):
    scores_df = queries.document_probabilities(spark, small_tables).filter("held_out")
    (gain,) = scores_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()
    assert gain > 0.05


def test_empty_model_treats_all_tokens_as_out_of_vocabulary(spark):
    model = suffix_tree.train(documents(spark, []))
    scores_df = suffix_tree.score(documents(spark, [(1, "a b"), (2, None)]), model)
    assert collect_tuples(scores_df) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert suffix_tree.score(documents(spark, []), model).isEmpty()
