"""Pure-Python reference implementation of Merkle manifests, built level by level."""

from hashlib import sha256
from itertools import groupby

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    values = (row[name] for name in FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's proof: its (left, right) siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            group_start = position - position % fanout
            proof.append(
                (
                    nodes[group_start:position],
                    nodes[position + 1 : group_start + fanout],
                )
            )
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def fold(node: str, proof: list) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(*left_siblings, node, *right_siblings)
    return node


def entries(rows: list, fanout: int = 3) -> list[tuple]:
    """Return (doc_id, source, position, subroot, root, leaf, proof) for each row."""

    def sort_key(row) -> tuple:
        source_key = row.source is not None, (row.source or "").encode()
        return source_key, row.doc_id is not None, row.doc_id or 0, leaf_of(row)

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row.source)
    ]
    subtrees = [tree(list(map(leaf_of, group)), fanout) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (
            row.doc_id,
            row.source,
            position,
            subroot,
            root,
            leaf_of(row),
            proofs[position] + subroot_proof,
        )
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for position, row in enumerate(group)
    ]
