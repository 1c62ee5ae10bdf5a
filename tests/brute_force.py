"""Brute-force, single-machine reference implementations of queries that SQL cannot express."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

DELIVERY_START = datetime(2024, 12, 1, tzinfo=timezone.utc)


def solve_als_vector(
    fixed_factors: np.ndarray, counts: np.ndarray, regularisation: float = 0.05
) -> np.ndarray:
    """Return the vector minimising the implicit-feedback loss, given event counts per fixed vector."""
    rated = counts > 0
    if not rated.any():
        return np.zeros(fixed_factors.shape[1])
    weighted = fixed_factors.T * (1 + counts)
    ridge = regularisation * rated.sum() * np.eye(fixed_factors.shape[1])
    return np.linalg.solve(weighted @ fixed_factors + ridge, weighted @ rated)


def als_loss(
    counts: np.ndarray, user_factors: np.ndarray, item_factors: np.ndarray
) -> float:
    rated = counts > 0
    norms = (user_factors**2).sum(axis=1)[:, None] + (item_factors**2).sum(axis=1)
    return float(
        ((1 + counts) * (rated - user_factors @ item_factors.T) ** 2).sum()
        + 0.05 * norms[rated].sum()
    )


def als_sweep(
    counts: np.ndarray, item_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    user_factors = np.array([solve_als_vector(item_factors, row) for row in counts])
    return user_factors, np.array(
        [solve_als_vector(user_factors, column) for column in counts.T]
    )


def ndcg(items: list, relevant: set, k: int) -> float:
    gains = [1 / math.log2(position + 2) for position in range(k)]
    return sum(gain for gain, item in zip(gains, items) if item in relevant) / sum(
        gains[: len(relevant)]
    )


def mean_group_ndcg(rows: list[dict], scores, k: int = 20) -> float:
    """Return the mean NDCG over the users in ``rows`` with at least one positive label."""
    ranked = defaultdict(list)
    relevant = defaultdict(set)
    for row, _ in sorted(
        zip(rows, scores), key=lambda pair: (-pair[1], pair[0]["item_id"])
    ):
        ranked[row["user_id"]].append(row["item_id"])
        if row["label"]:
            relevant[row["user_id"]].add(row["item_id"])
    return sum(ndcg(ranked[user], relevant[user], k) for user in relevant) / max(
        len(relevant), 1
    )


def compute_lambdas(label: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Compute each row's rank, gradient and hessian from all pairs in a group; ties keep input order."""
    rank = np.argsort(np.argsort(-score, kind="stable")) + 1
    discount = 1 / np.log2(1 + rank)
    result = np.zeros((3, len(rank)))
    ideal_dcg = sum(1 / math.log2(position + 2) for position in range(label.sum()))
    result[0] = rank
    for i in np.flatnonzero(label):
        rho = (1 - np.tanh((score[i] - score[~label]) / 2)) / 2
        lambdas = rho * np.abs(discount[i] - discount[~label]) / ideal_dcg
        result[1:, i] = lambdas.sum(), (lambdas * (1 - rho)).sum()
        result[1:, ~label] += -lambdas, lambdas * (1 - rho)
    return result


def compute_grouped_lambdas(rows: list[dict], scores: np.ndarray) -> np.ndarray:
    groups = defaultdict(list)
    result = np.zeros((3, len(rows)))
    for i in sorted(
        range(len(rows)), key=lambda i: (rows[i]["item_id"], rows[i]["example_id"])
    ):
        groups[rows[i]["user_id"]].append(i)
    labels = np.array([row["label"] == 1 for row in rows])
    for indices in groups.values():
        result[:, indices] = compute_lambdas(labels[indices], scores[indices])
    return result


def build_trees_from_nodes(nodes: list[dict]) -> list[dict]:
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["tree_no"]][node["node_no"]] = node
    return [trees[tree_no] for tree_no in sorted(trees)]


def find_leaf(tree: dict, features: dict) -> dict:
    node = tree[0]
    while not node["is_leaf"]:
        goes_left = features.get(node["feature_name"], 0) <= node["threshold"]
        node = tree[node["left_no"] if goes_left else node["right_no"]]
    return node


def fit_best_first_tree(
    columns: dict[str, np.ndarray],
    grad_hess,
    n_bins: int,
    min_rows: int,
    l2_penalty: float,
    max_leaves=63,
) -> dict[int, dict]:
    """Grow a tree best-first, evaluating every threshold of every feature at each leaf."""
    (gradient, hessian), n_rows = grad_hess, len(grad_hess[0])
    quantile_ranks = [math.ceil(i * n_rows / n_bins) - 1 for i in range(1, n_bins)]
    thresholds = [
        (name, x)
        for name, values in columns.items()
        for x in np.unique(np.sort(values)[quantile_ranks])
    ]

    def score_leaf(rows):
        return gradient[rows].sum() ** 2 / (hessian[rows].sum() + l2_penalty)

    def add_leaf(rows):
        node_no = len(tree)
        curvature = hessian[rows].sum() + l2_penalty
        value = 0.05 * gradient[rows].sum() / curvature if curvature else 0.0
        tree[node_no] = {"row_count": len(rows), "is_leaf": True, "leaf_value": value}
        for name, threshold in thresholds:
            sides = (
                rows[columns[name][rows] <= threshold],
                rows[columns[name][rows] > threshold],
            )
            if all(
                len(side) >= min_rows and hessian[side].sum() >= 0.001 for side in sides
            ):
                candidates.append(
                    (
                        sum(map(score_leaf, sides)) - score_leaf(rows),
                        node_no,
                        name,
                        threshold,
                        sides,
                    )
                )
        return node_no

    tree, candidates = {}, []
    add_leaf(np.arange(n_rows))
    while (
        len(tree) < 2 * max_leaves - 1
        and (max_gain := max((c[0] for c in candidates), default=0)) > 1e-6
    ):
        gain, node_no, name, threshold, sides = next(
            c for c in candidates if c[0] >= max_gain * (1 - 1e-9)
        )
        candidates[:] = [
            candidate for candidate in candidates if candidate[1] != node_no
        ]
        split = {"feature_name": name, "threshold": float(threshold), "gain": gain}
        children = dict(zip(("left_no", "right_no"), map(add_leaf, sides)))
        tree[node_no] |= {"is_leaf": False, "leaf_value": None, **split, **children}
    return tree


class BruteForceReference:
    """Reference results. Each method named after a query returns that query's expected rows."""

    def __init__(self, data_dir: str, loaded_before: datetime | None = None):
        self.data_dir = data_dir
        self.events = [
            row
            for row in self.table("ratings")
            if None not in (row["user_id"], row["item_id"], row["rated_at"])
            and (loaded_before is None or row["loaded_at"] < loaded_before)
        ]
        self.history = defaultdict(list)
        for row in sorted(
            self.events, key=lambda row: (row["rated_at"], row["item_id"])
        ):
            self.history[row["user_id"]].append(row["item_id"])
        eligible = {
            user: items
            for user, items in sorted(self.history.items())
            if len(items) > 2
        }
        self.train = {user: Counter(items[:-2]) for user, items in eligible.items()}
        self.held = {
            user: {"val": items[-2], "test": items[-1]}
            for user, items in eligible.items()
        }
        self.popularity = Counter(
            item for items in eligible.values() for item in items[:-2]
        )
        vectors = sorted(
            (row["item_id"], row["factors"]) for row in self.table("item_factors")
        )
        self.items = [item for item, _ in vectors]
        self.vectors = np.array([factors for _, factors in vectors])
        self.genres = {
            row["item_id"]: set((row["genres"] or "").split("|")) - {""}
            for row in self.table("movies")
        }
        self.trees = build_trees_from_nodes(self.table("ranker_nodes"))
        self.feature_names = [
            row["feature_name"] for row in self.table("ranker_features")
        ]

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def examples(self, split_name: str) -> list[dict]:
        return [
            row
            for row in self.table("ranker_examples")
            if row["split_name"] == split_name
        ]

    def counts(self, seen: Counter) -> np.ndarray:
        return np.array([seen.get(item, 0) for item in self.items])

    def train_matrix(self) -> np.ndarray:
        items = sorted(self.popularity)
        return np.array(
            [[seen.get(item, 0) for item in items] for seen in self.train.values()]
        )

    @cached_property
    def users(self) -> dict[int, np.ndarray]:
        return {
            user: solve_als_vector(self.vectors, self.counts(seen))
            for user, seen in self.train.items()
        }

    def unseen_by_score(self, vector: np.ndarray, seen) -> list[tuple[int, float]]:
        scored = zip(self.items, (self.vectors * vector).sum(axis=1).tolist())
        return sorted(
            (pair for pair in scored if pair[0] not in seen), key=lambda pair: -pair[1]
        )

    @cached_property
    def candidates(self) -> dict[int, list[tuple[int, float]]]:
        return {
            user: self.unseen_by_score(vector, self.train[user])[:500]
            for user, vector in self.users.items()
        }

    def features(self, user: int, item: int, score: float) -> dict:
        genre_flags = {f"genre_{genre}": 1 for genre in self.genres.get(item, ())}
        counts = {
            "item_pop": self.popularity[item],
            "user_act": len(self.history[user]) - 2,
        }
        return {"als_score": score, **counts, **genre_flags}

    def predict(self, features: dict) -> float:
        return sum(find_leaf(tree, features)["leaf_value"] for tree in self.trees)

    def reranked(self, user: int, candidates) -> list[tuple[int, float, float]]:
        scored = [
            (item, score, self.predict(self.features(user, item, score)))
            for item, score in candidates
        ]
        return sorted(scored, key=lambda row: (-row[2], row[0]))

    def quality(self, rankings: dict[int, list], ks) -> list[tuple]:
        rows = []
        for split_name in ("val", "test"):
            cases = [
                ([entry[0] for entry in rankings[user]], self.held[user][split_name])
                for user in rankings
            ]
            for k in ks:
                recall = np.mean([item in items[:k] for items, item in cases])
                mean_ndcg = np.mean([ndcg(items, {item}, k) for items, item in cases])
                rows.append((split_name, k, len(cases), recall, mean_ndcg))
        return rows

    def als_fold_in(self):
        for user, vector in self.users.items():
            yield user, np.count_nonzero(self.counts(self.train[user])), vector.tolist()

    def als_objective(self):
        for user, vector in self.users.items():
            counts = self.counts(self.train[user])
            rated = counts > 0
            loss = (1 + counts) * (rated - self.vectors @ vector) ** 2
            penalty = 0.05 * rated.sum() * vector @ vector
            yield user, rated.sum(), loss[rated].sum(), loss[~rated].sum(), penalty

    def retrieval_model_io(self):
        for kind, pairs in (
            ("user", self.users.items()),
            ("item", zip(self.items, self.vectors)),
        ):
            for idx, (raw_id, vector) in enumerate(pairs):
                yield kind, raw_id, idx, vector.astype(np.float32).tolist()

    def retrieve_candidates(self):
        for user, ranked in self.candidates.items():
            yield from (
                (user, rank, *pair) for rank, pair in enumerate(ranked[:200], 1)
            )

    def stream_fresh_candidates(self):
        for user, items in self.history.items():
            seen = Counter(items)
            ranked = self.unseen_by_score(
                solve_als_vector(self.vectors, self.counts(seen)), seen
            )
            yield from ((user, rank, *pair) for rank, pair in enumerate(ranked[:50], 1))

    def fold_in_new_items(self):
        user_factors = np.array(list(self.users.values()))
        for item in set(self.popularity) - set(self.items):
            counts = np.array([seen[item] for seen in self.train.values()])
            yield item, np.count_nonzero(counts), solve_als_vector(
                user_factors, counts
            ).tolist()

    def item_audience(self):
        user_ids = list(self.users)
        user_factors = np.array(list(self.users.values()))
        for item, vector in zip(self.items, self.vectors):
            scores = user_factors @ vector
            order = np.argsort(-scores.round(9), kind="stable").tolist()
            top_indices = [i for i in order if item not in self.train[user_ids[i]]][
                :100
            ]
            yield from (
                (item, rank, user_ids[i], scores[i])
                for rank, i in enumerate(top_indices, 1)
            )

    def similar_items(self):
        norms = np.linalg.norm(self.vectors, axis=1)
        item_ids = np.array(self.items)[norms > 0]
        unit_vectors = self.vectors[norms > 0] / norms[norms > 0, None]
        for item, unit_vector in zip(item_ids.tolist(), unit_vectors):
            cosines = unit_vectors @ unit_vector
            order = np.argsort(-cosines.round(9), kind="stable")
            for rank, i in enumerate(order[item_ids[order] != item][:10], 1):
                yield item, rank, int(item_ids[i]), cosines[i]

    def holdout_rank(self):
        for user, vector in self.users.items():
            ranked = [
                item for item, _ in self.unseen_by_score(vector, self.train[user])
            ]
            for split_name, item in self.held[user].items():
                rank = ranked.index(item) + 1 if item in ranked else None
                yield split_name, user, item, len(ranked), rank

    def als_warm_start(self):
        saved_factors = dict(zip(self.items, self.vectors))
        counts = self.train_matrix()
        losses = []
        item_factors = np.array(
            [
                saved_factors.get(item, 0 * self.vectors[0])
                for item in sorted(self.popularity)
            ]
        )
        while len(losses) < 2 or (
            len(losses) < 20 and losses[-1] <= 0.995 * losses[-2]
        ):
            user_factors, item_factors = als_sweep(counts, item_factors)
            losses.append(als_loss(counts, user_factors, item_factors))
        return enumerate(losses, 1)

    def evaluate_retrieval(self):
        return self.quality(self.candidates, (20, 50))

    def retrieval_by_segment(self):
        segment_hits = defaultdict(list)
        for user, ranked in self.candidates.items():
            item = self.held[user]["test"]
            counts = {
                "user_act": self.train[user].total(),
                "item_pop": self.popularity[item],
            }
            segments = [
                (name, str(2 ** count.bit_length() // 2))
                for name, count in counts.items()
            ]
            for segment in segments + [
                ("genre", genre) for genre in self.genres.get(item) or [""]
            ]:
                segment_hits[segment].append(item in dict(ranked[:50]))
        return [
            (*segment, len(hits), sum(hits), np.mean(hits))
            for segment, hits in segment_hits.items()
        ]

    @cached_property
    def recommended(self) -> dict[int, list[tuple[int, float, float]]]:
        return {
            user: self.reranked(user, ranked[:200])
            for user, ranked in self.candidates.items()
        }

    def evaluate_reranking_gain(self):
        for stage, rankings in (
            ("retrieval", self.candidates),
            ("reranked", self.recommended),
        ):
            yield from ((stage, *row) for row in self.quality(rankings, (10, 20, 50)))

    def recommend_all_users(self):
        for user, ranked in self.recommended.items():
            yield from (
                (user, rank, row[0], row[2]) for rank, row in enumerate(ranked[:10], 1)
            )

    def refresh_recommendations(self):
        updated_users = {
            row["user_id"] for row in self.events if row["loaded_at"] >= DELIVERY_START
        }
        for refreshed, source in (
            (True, self),
            (False, BruteForceReference(self.data_dir, DELIVERY_START)),
        ):
            rows = source.recommend_all_users()
            yield from (
                (*row, refreshed)
                for row in rows
                if (row[0] in updated_users) == refreshed
            )

    def recommend_requests(self):
        for request_id, request in {
            row["request_id"]: row for row in self.table("requests")
        }.items():
            user = request["user_id"]
            k = 10 if request["k"] is None else request["k"]
            n_candidates = (
                200 if request["n_candidates"] is None else request["n_candidates"]
            )
            if user is None or not 1 <= k <= 50 or not 50 <= n_candidates <= 500:
                yield request_id, user, k, [], "invalid request", None, None
            elif user not in self.train:
                yield request_id, user, k, [], "unknown user_id", None, None
            else:
                ranked = [
                    row[0]
                    for row in self.reranked(user, self.candidates[user][:n_candidates])
                ]
                counts = (
                    (len(ranked), len(self.feature_names)) if ranked else (None, None)
                )
                yield request_id, user, k, ranked[:k], None, *counts

    recommend_stream = recommend_requests

    def rerank_lists(self):
        for row in self.table("ranked_lists"):
            user = row["user_id"]
            if user in self.train:
                scores = dict(self.unseen_by_score(self.users[user], ()))
                items = set(row["item_ids"] or ()) - {None} - set(self.train[user])
                ranked = self.reranked(
                    user, [(item, scores.get(item, 0.0)) for item in items]
                )
                yield from (
                    (row["list_id"], rank, *entry)
                    for rank, entry in enumerate(ranked[:10], 1)
                )

    def feature_drift(self):
        training_rows = [row for row in self.examples("val") if row["als_score"] != 0]
        serving_rows = [
            self.features(user, item, score)
            for user, _, item, score in self.retrieve_candidates()
        ]
        for name in self.feature_names:
            samples = [
                [row.get(name, 0) for row in rows]
                for rows in (training_rows, serving_rows)
            ]
            yield name, *(
                statistic(values)
                for values in samples
                for statistic in (np.mean, np.std)
            )

    def ranker_feature_ablation(self):
        rows = self.examples("test")
        split_counts = Counter(
            node["feature_name"] for tree in self.trees for node in tree.values()
        )
        baseline_ndcg = mean_group_ndcg(rows, map(self.predict, rows))
        for name in self.feature_names:
            scores = (self.predict(row | {name: 0}) for row in rows)
            yield name, split_counts[name], baseline_ndcg, mean_group_ndcg(rows, scores)

    def ranker_refit_leaves(self):
        val_rows = self.examples("val")
        rows = val_rows + self.examples("test")
        scores = np.zeros(len(rows))
        for tree in self.trees:
            leaves = np.array([find_leaf(tree, row)["node_no"] for row in rows])
            _, *grad_hess = compute_grouped_lambdas(val_rows, scores[: len(val_rows)])
            gradient, hessian = (
                np.bincount(leaves[: len(val_rows)], w, max(tree) + 1)
                for w in grad_hess
            )
            scores += (0.05 * gradient / (hessian + 1))[leaves]
        return [
            (row["example_id"], row["split_name"], score)
            for row, score in zip(rows, scores)
        ]

    @cached_property
    def slots(self) -> list[str]:
        return [
            row["feature_name"]
            for row in sorted(
                self.table("ranker_features"), key=lambda row: row["slot"]
            )
        ]

    def ranker_grow_tree(self):
        rows = self.examples("val")
        columns = {
            name: np.array([row.get(name, 0) for row in rows]) for name in self.slots
        }
        grad_hess = compute_grouped_lambdas(
            rows, np.array(list(map(self.predict, rows)))
        )[1:]
        fields = (
            "row_count feature_name threshold gain left_no right_no leaf_value".split()
        )
        for node_no, node in fit_best_first_tree(
            columns, grad_hess, 255, 50, 0.0
        ).items():
            yield node_no, *map(node.get, fields)

    def shapley_values(self, row: dict) -> tuple[float, list[float]]:
        """Return the base value and exact Shapley values by evaluating every feature coalition."""
        val_rows, names = self.examples("val"), self.slots
        columns = {
            name: np.array([val_row.get(name, 0) for val_row in val_rows])
            for name in names
        }

        def compute_expectation(tree, node, node_mask, coalition):
            if node["is_leaf"]:
                return node["leaf_value"]
            left_mask = columns[node["feature_name"]] <= node["threshold"]
            left_fraction = (
                (node_mask & left_mask).sum() / node_mask.sum()
                if node_mask.any()
                else 0.5
            )
            if node["feature_name"] in coalition:
                left_fraction = float(
                    row.get(node["feature_name"], 0) <= node["threshold"]
                )
            branches = (left_fraction, "left_no", left_mask), (
                1 - left_fraction,
                "right_no",
                ~left_mask,
            )
            return sum(
                weight
                * compute_expectation(
                    tree, tree[node[child_key]], node_mask & branch_mask, coalition
                )
                for weight, child_key, branch_mask in branches
                if weight
            )

        root_mask = np.ones(len(val_rows), bool)
        coalitions = (
            frozenset(subset)
            for n in range(len(names) + 1)
            for subset in combinations(names, n)
        )
        expectations = {
            coalition: sum(
                compute_expectation(tree, tree[0], root_mask, coalition)
                for tree in self.trees
            )
            for coalition in coalitions
        }
        return expectations[frozenset()], [
            sum(
                (expectations[coalition | {name}] - expectations[coalition])
                / (len(names) * math.comb(len(names) - 1, len(coalition)))
                for coalition in expectations
                if name not in coalition
            )
            for name in names
        ]

    def explain_recommendations(self):
        for user, ranked in self.recommended.items():
            counts = self.counts(self.train[user])
            ridge = 0.05 * np.count_nonzero(counts) * np.eye(self.vectors.shape[1])
            normal_matrix = self.vectors.T * (1 + counts) @ self.vectors + ridge
            for rank, (item, score, _) in enumerate(ranked[:10], 1):
                direction = np.linalg.solve(
                    normal_matrix, self.vectors[self.items.index(item)]
                )
                contributions = (1 + counts) * (self.vectors @ direction)
                top_indices = sorted(
                    np.flatnonzero(counts), key=lambda i: -round(contributions[i], 9)
                )[:3]
                for reason_no, i in enumerate(top_indices, 1):
                    yield user, rank, item, score, reason_no, self.items[
                        i
                    ], contributions[i]

    def backfill_shown_lists(self):
        vocabulary = sorted(set().union(*self.genres.values()))
        for impression in (
            row for row in self.table("ranked_lists") if row["user_id"] is not None
        ):
            user, item_ids, shown_at = (
                impression["user_id"],
                impression["item_ids"] or [],
                impression["shown_at"],
            )
            shown_ts = shown_at.timestamp()
            past_events = [
                row
                for row in self.events
                if row["rated_at"] < shown_ts and row["loaded_at"] < shown_at
            ]
            popularity = Counter(row["item_id"] for row in past_events)
            seen = Counter(
                row["item_id"] for row in past_events if row["user_id"] == user
            )
            scores = dict(
                zip(
                    self.items,
                    self.vectors @ solve_als_vector(self.vectors, self.counts(seen)),
                )
            )
            label_window_events = (
                row for row in self.events if 0 <= row["rated_at"] - shown_ts < 86_400
            )
            positives = {
                row["item_id"] for row in label_window_events if row["user_id"] == user
            }
            for item in set(item_ids) - {None}:
                genre_flags = [
                    int(genre in self.genres.get(item, ())) for genre in vocabulary
                ]
                features = (
                    scores.get(item, 0.0),
                    popularity[item],
                    seen.total(),
                    genre_flags,
                )
                entry = impression["list_id"], item, user, item_ids.index(item) + 1
                yield *entry, int(item in positives), *features
