"""Which instructions of a circuit undo each other."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


class GatePairs:
    """Finds cancelling instructions, given each gate's matrix by ``(opcode, arity)``."""

    def __init__(self, matrices: dict[tuple[str, int], np.ndarray], tol: float = 1e-9):
        self.matrices, self.tol, self.known = matrices, tol, {}

    def undoes(self, later: str, earlier: str, order: tuple[int, ...]) -> bool:
        """Whether ``later`` takes back ``earlier`` on the same qubits.

        ``order`` holds, for each argument of the later instruction, its place among the earlier one's.
        """
        key = later, earlier, order
        if key not in self.known:
            n = len(order)
            basis = np.arange(1 << n)
            index = sum(((basis >> place) & 1) << i for i, place in enumerate(order))
            product = self.matrices[later, n][np.ix_(index, index)] @ self.matrices[earlier, n] - np.eye(1 << n)
            self.known[key] = bool(max(np.abs(product.real).max(), np.abs(product.imag).max()) <= self.tol)
        return self.known[key]

    def remaining(self, opcodes: list[str], args: list[list[int]]) -> list[int]:
        """Positions of the instructions left once no pair cancels, in one pass over the program."""
        on_qubit, kept = defaultdict(list), set()
        for i, qubits in enumerate(args):
            before = {on_qubit[q][-1] if on_qubit[q] else -1 for q in qubits}
            j = before.pop()
            if (not before and j >= 0 and len(args[j]) == len(qubits)
                    and self.undoes(opcodes[i], opcodes[j], tuple(args[j].index(q) for q in qubits))):
                kept.remove(j)
                for q in qubits:
                    on_qubit[q].pop()
            else:
                kept.add(i)
                for q in qubits:
                    on_qubit[q].append(i)
        return sorted(kept)
