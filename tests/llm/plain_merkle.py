"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

import hashlib
from collections import defaultdict

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = (row[name] for name in COLUMNS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def fold(node_hash, proof):
    for left_siblings, right_siblings in proof:
        node_hash = digest(left_siblings, node_hash, right_siblings)
    return node_hash


def compute_root_and_proofs(level, arity):
    proofs, leaves_per_node = [[] for _ in level], 1
    while len(level) > 1:
        sibling_groups = [level[i : i + arity] for i in range(0, len(level), arity)]
        for i, proof in enumerate(proofs):
            group_index, position = divmod(i // leaves_per_node, arity)
            siblings = sibling_groups[group_index]
            proof.append(
                ("".join(siblings[:position]), "".join(siblings[position + 1 :]))
            )
        level, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * arity
    return level[0], proofs


def build_manifest(rows, arity=2):
    """Return the Merkle root and each row with its language subtree root and inclusion proof."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r))
    ):
        rows_by_lang[row["lang"] is not None, (row["lang"] or "").encode()].append(row)
    lang_groups = [rows_by_lang[lang] for lang in sorted(rows_by_lang)]
    subtrees = [
        compute_root_and_proofs([*map(leaf_of, lang_rows)], arity)
        for lang_rows in lang_groups
    ]
    root, subroot_proofs = compute_root_and_proofs(
        [subroot for subroot, _ in subtrees], arity
    )
    return root, [
        (row, subroot, proof + subroot_proof)
        for lang_rows, (subroot, proofs), subroot_proof in zip(
            lang_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(lang_rows, proofs)
    ]
