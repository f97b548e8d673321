"""Chat formatting with the cheapest repair of illegal role sequences.

Chat models are trained on conversations that alternate: an optional system turn,
then user and assistant in turn. Collected conversations break this rule. Each
turn can be kept, relabelled, merged into the turn before it, or preceded by an
inserted empty turn, at the costs below. Dynamic programming over the automaton
of legal turns finds the cheapest choice for the whole conversation.

What a turn does to the automaton depends on its role alone: it is a 4 x 4 matrix
of costs between states, and a run of turns is the (min, +) product of theirs. A
conversation can therefore be spread over many partitions. Each partition reports
the matrices of its first and last conversation, the driver fixes the states at
the partition borders from those, and every partition then repairs its own part.

The result has one row per turn of the repaired conversation, and one per merged
turn; ``rendered`` joined in the order of ``place`` is the formatted conversation.

Turns come in the order of ``turn`` (null first), then role and text; repeated rows
are repeated turns and end up merged. Null texts are empty. A null or unknown role
fits any turn at a small cost. Rows with a null conversation id form one conversation.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fillmark.functions.shipping import ship_by_value
from fillmark.session import shared_dir

ship_by_value(__name__)

ROLES = ["system", "user", "assistant"]
#: The role that may follow each state: the beginning, then a turn of each role.
LEGAL = {0: [0, 1], 1: [1], 2: [2], 3: [1]}
RELABEL, NAME_UNKNOWN, MERGE, INSERT = 3, 1, 2, 4

_STATES = range(4)  # 0 is the beginning, k + 1 follows a turn of ROLES[k]
_NEVER = 1 << 40


def _actions(role: int) -> dict[tuple[int, int], tuple[int, str, int | None]]:
    """For a turn of a role (3: unknown), the cheapest (cost, action, inserted role) between two states."""
    best: dict = {}
    for before in _STATES:
        options = [(before, MERGE, "merge", None)] if before else []
        options += [(new + 1, 0, "keep", None) for new in LEGAL[before]]
        options += [(new + 1, INSERT, "keep", extra) for extra in LEGAL[before] for new in LEGAL[extra + 1]]
        for after, cost, action, extra in options:
            if after - 1 != role:
                cost += NAME_UNKNOWN if role == 3 else RELABEL
                action = "relabel" if action == "keep" else action
            best[before, after] = min(best.get((before, after), (_NEVER, "", None)), (cost, action, extra), key=lambda x: x[0])
    return best


ACTIONS = [_actions(r) for r in range(4)]
_COSTS = np.array([[[a.get((s, t), (_NEVER,))[0] for t in _STATES] for s in _STATES] for a in ACTIONS])


def run_costs(roles: np.ndarray) -> np.ndarray:
    """The cheapest cost of a run of turns between each two states."""
    costs = np.where(np.eye(4, dtype=bool), 0, _NEVER)
    for role in roles:
        costs = np.minimum((costs[:, :, None] + _COSTS[role]).min(axis=1), _NEVER)
    return costs


def repair(roles: np.ndarray, start: int = 0, end: int | None = None) -> list[tuple[int, str, int | None]]:
    """The cheapest (role, action, role inserted before) of each turn, from one state to another or to any."""
    costs = np.full((len(roles) + 1, 4), _NEVER)
    costs[0, start] = 0
    for i, role in enumerate(roles):
        costs[i + 1] = np.minimum((costs[i][:, None] + _COSTS[role]).min(axis=0), _NEVER)
    state = int(costs[-1].argmin()) if end is None else end
    chosen = []
    for i in range(len(roles) - 1, -1, -1):
        before = int((costs[i] + _COSTS[roles[i]][:, state]).argmin())
        _, action, extra = ACTIONS[roles[i]][before, state]
        chosen.append((state - 1, action, extra))
        state = before
    return chosen[::-1]


def _role_numbers(column: pa.Array) -> np.ndarray:
    known = {r: i for i, r in enumerate(ROLES)}
    return np.array([known.get((r or "").strip().lower(), 3) for r in column.to_pylist()], np.int64)


def _conversations(ids: list) -> list[tuple[int, int]]:
    edges = [i for i in range(1, len(ids)) if ids[i] != ids[i - 1]]
    return list(itertools.pairwise([0, *edges, len(ids)])) if ids else []


def _border_states(parts: list) -> dict[int, tuple[int, int | None, bool, bool]]:
    """Per partition: entry state of its first conversation, exit state of its last, and whether they go on beyond."""
    joined = [a.last == b.first for a, b in itertools.pairwise(parts)] + [False]
    matrix = lambda values: np.array(values).reshape(4, 4)
    # Cheapest way to finish the last conversation of each partition from each state, from the back.
    to_go = [np.zeros(4, np.int64) for _ in parts]
    for i in range(len(parts) - 2, -1, -1):
        if joined[i]:
            beyond = to_go[i + 1] if parts[i + 1].single else np.zeros(4, np.int64)
            to_go[i] = (matrix(parts[i + 1].first_costs) + beyond).min(axis=1)
    borders, entry = {}, 0
    for i, part in enumerate(parts):
        leaving = None
        if joined[i]:
            leaving = int((matrix(part.last_costs)[entry if part.single else 0] + to_go[i]).argmin())
        borders[part.part] = entry, leaving, bool(i and joined[i - 1]), joined[i]
        entry = leaving or 0
    return borders


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Repair and render all conversations.

    Returns the conversation id, ``place`` (order), ``turn`` (null for inserted ones),
    ``role`` after the repair, ``action`` (keep, relabel, merge or insert) and ``rendered``.
    """
    shared_dir(turns.sparkSession)  # sets a checkpoint folder where the session has none
    names = ["conv_id", "turn", "role", "text"]
    rows = turns.select(*(F.col(c).alias(n) for c, n in zip([conv_id, turn, role, text], names, strict=True)))
    # Range partitions split a long conversation by its turns; the checkpoint fixes what each of them holds.
    rows = rows.repartitionByRange(*names).sortWithinPartitions(*names).checkpoint()
    id_type, turn_type = rows.schema["conv_id"].dataType, rows.schema["turn"].dataType

    def summarise(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        ids, roles = table["conv_id"].to_pylist(), _role_numbers(table["role"])
        runs = _conversations(ids)
        first, last = (run_costs(roles[a:b]).ravel().tolist() for a, b in (runs[0], runs[-1]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()]), pa.array([ids[0]], to_arrow_type(id_type)), pa.array([ids[-1]], to_arrow_type(id_type)),
             pa.array([len(runs) == 1]), pa.array([first]), pa.array([last])], summary.names)

    summary = T.StructType([
        T.StructField("part", T.LongType()), T.StructField("first", id_type), T.StructField("last", id_type),
        T.StructField("single", T.BooleanType()), T.StructField("first_costs", T.ArrayType(T.LongType())),
        T.StructField("last_costs", T.ArrayType(T.LongType()))])
    borders = _border_states(sorted(rows.mapInArrow(summarise, summary).collect(), key=lambda r: r.part))

    def render(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        part = TaskContext.get().partitionId()
        entry, leaving, begun, goes_on = borders[part]
        ids, order, texts = (table[c].to_pylist() for c in ("conv_id", "turn", "text"))
        roles, out = _role_numbers(table["role"]), []
        runs = _conversations(ids)
        for a, b in runs:
            continued, continues = begun and a == 0, goes_on and b == len(ids)
            chosen = repair(roles[a:b], entry if continued else 0, leaving if continues else None)
            for i, (new, action, extra) in zip(range(a, b), chosen, strict=True):
                # A turn is closed by what follows it, since merged turns may still be added to it.
                close = "" if i == a and not continued else "<|end|>\n"
                if extra is not None:
                    out.append((ids[i], None, ROLES[extra], "insert", f"{close}<|{ROLES[extra]}|>\n"))
                    close = "<|end|>\n"
                head = "\n" if action == "merge" else f"{close}<|{ROLES[new]}|>\n"
                tail = "<|end|>\n" if i == b - 1 and not continues else ""
                content = (texts[i] or "").replace("<|", "< |")  # a text cannot open or close turns
                out.append((ids[i], order[i], ROLES[new], action, head + content + tail))
        columns = [list(c) for c in zip(*out, strict=True)]
        place = (part << 33) + np.arange(len(out))
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], to_arrow_type(id_type)), pa.array(place), pa.array(columns[1], to_arrow_type(turn_type)),
             *(pa.array(c, pa.string()) for c in columns[2:])], result.names)

    result = T.StructType([
        T.StructField(conv_id, id_type), T.StructField("place", T.LongType()), T.StructField("turn", turn_type),
        T.StructField("role", T.StringType()), T.StructField("action", T.StringType()), T.StructField("rendered", T.StringType())])
    return rows.mapInArrow(render, result)
