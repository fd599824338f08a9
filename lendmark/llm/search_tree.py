"""An AVL tree with the two operations that best-fit packing needs."""

from typing import NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    key: tuple
    right: "_Node | None"
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _node(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if they are unbalanced."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _node(outer, pivot, _node(inner, key, right))
        return _node(
            _node(outer, pivot, inner.left), inner.key, _node(inner.right, key, right)
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _node(_node(left, key, inner), pivot, outer)
        return _node(
            _node(left, key, inner.left), inner.key, _node(inner.right, pivot, outer)
        )
    return _node(left, key, right)


def _insert(node: _Node | None, key: tuple) -> _Node:
    if node is None:
        return _node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_ceiling(
    node: _Node | None, min_key: tuple
) -> tuple[tuple | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < min_key:
        ceiling, right = _pop_ceiling(node.right, min_key)
        return ceiling, _rebalance(node.left, node.key, right)
    ceiling, left = _pop_ceiling(node.left, min_key)
    if ceiling is not None:
        return ceiling, _rebalance(left, node.key, node.right)
    successor, right = _pop_ceiling(node.right, node.key)
    return node.key, left if successor is None else _rebalance(left, successor, right)


class SearchTree:
    """A sorted collection of tuples with O(log n) insertion and removal."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of keys on the longest path from the root."""
        return _height(self._root)

    def add(self, key: tuple) -> None:
        """Insert a key."""
        self._root = _insert(self._root, key)

    def pop_ceiling(self, min_key: tuple) -> tuple | None:
        """Remove and return the smallest key >= ``min_key``, or ``None`` if there is none."""
        ceiling, self._root = _pop_ceiling(self._root, min_key)
        return ceiling
