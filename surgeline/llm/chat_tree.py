"""Chat training data as a prefix tree.

Conversations that begin with the same turns share them: each different
beginning is one segment, written once, and the segments stand in depth-first
order.  With a segment come the position of its first token, as if its
conversation stood alone, and the intervals of the stream that its tokens may
attend to besides their own segment: those of its ancestors.

A turn is written as ``<|im_start|>role``, a new line, the text,
``<|im_end|>`` and a new line.  A backslash before ``|`` takes the meaning of
control strings that stand inside a role or text, and backslashes are doubled,
so the exact texts can be read back.  The loss covers assistant texts only.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.config import materialize
from surgeline.llm.tokens import encoder, vocabulary

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
TURN = ("conv_id long, depth int, last boolean, path binary, node binary, position long, n_tokens long, loss_from int, loss_to int, ids binary")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def _turns(content):
    """Number each conversation's turns, tokenise them, and name each beginning by a running digest."""
    def run(batches):
        tokens, current, depth, digest, position, path, held = encoder(content.value), object(), 0, None, 0, [], None

        def write(rows):
            columns = list(zip(*rows))
            types = [pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in TURN.split(", ")])

        for batch in batches:
            out = []
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            heads = tokens.encode([f"{START}{escape(role)}".replace("\n", "\\n") + "\n" for role in roles])
            bodies = tokens.encode([escape(text) for text in texts])
            close, = tokens.encode([END])
            for conv, role, text, head, body in zip(batch.column("conv_id").to_pylist(), roles, texts, heads, bodies):
                if held and conv != current:
                    out.append((*held[:2], True, b"".join(path), *held[4:]))
                    held = None
                if conv != current:
                    current, depth, digest, position, path = conv, 0, hashlib.blake2b(digest_size=16), 0, []
                elif held:
                    out.append(held)
                for part in (role, text):
                    raw = part.encode("utf-8", "replace")
                    digest.update(len(raw).to_bytes(8, "little") + raw)
                node, ids = digest.digest(), head + body + close
                path.append(node[:8])
                loss = (len(head) // 4, (len(head) + len(body)) // 4) if role == TRAINED_ROLE else (0, 0)
                held = (conv, depth, False, None, node, position, len(ids) // 4, *loss, ids)
                depth, position = depth + 1, position + len(ids) // 4
            if out:
                yield write(out)
        if held:
            yield write([(*held[:2], True, b"".join(path), *held[4:])])
    return run


def _number(batches):
    """Number sorted rows across partitions, with gaps between these."""
    at = TaskContext.get().partitionId() << 40
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(np.arange(at, at + batch.num_rows))], names=["conv_id", "run"])
        at += batch.num_rows


def _ancestors(batches):
    """The intervals of the stream before each turn of its conversation, from turns sorted by depth."""
    current, spans = object(), []
    for batch in batches:
        rows = []
        for conv, node, owner, start, n, last in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "node", "owner", "start", "n_tokens", "last"))):
            if conv != current:
                current, spans = conv, []
            before = list(spans)
            if spans and spans[-1]["run"] == owner and spans[-1]["to"] == start:
                spans[-1] = spans[-1] | {"to": start + n}
            else:
                spans.append({"run": owner, "from": start, "to": start + n})
            rows.append((conv, node, before, list(spans) if last else None))
        kind = pa.list_(pa.struct([("run", pa.int64()), ("from", pa.int64()), ("to", pa.int64())]))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), kind, kind))], names=["conv_id", "node", "ancestors", "whole"])


def build(turns: DataFrame, tokenizer_folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of all conversations (``conv_id, turn, role, text``), as segments and conversations.

    Segments: ``run, start, n_tokens, position, loss_from, loss_to, ids,
    ancestors``, where ``start`` is the place in the depth-first stream,
    ``run`` the conversation that brought the segment in, and ``ancestors``
    intervals ``run, from, to`` of the stream.  Conversations: ``conv_id`` and
    the intervals of its ``whole`` text.  Null roles and texts are empty ones;
    turns of equal number are ordered by role and text.
    """
    content = turns.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_folder))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    said = materialize(rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_turns(content), TURN), "chat-turns")
    # Sorted by their paths, conversations with a common beginning stand together at every depth.
    order = materialize(said.where("last").select("path", "conv_id").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                        .mapInArrow(_number, "conv_id long, run long"), "chat-order")
    placed = said.join(order, said["conv_id"].eqNullSafe(order["conv_id"])).drop(order["conv_id"])
    first = placed.groupBy("node").agg(F.min(F.struct("run", "depth", "position", "n_tokens", "loss_from", "loss_to", "ids")).alias("own")).select("node", "own.*")
    part = F.shiftright("run", 40)
    local = first.withColumn("part", part).withColumn("at", F.sum("n_tokens").over(Window.partitionBy("part").orderBy("run", "depth")) - F.col("n_tokens"))
    local = materialize(local, "chat-segments")
    ahead = local.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("ahead"))
    segments = local.join(ahead, "part").withColumn("start", F.col("ahead") + F.col("at")).drop("part", "ahead", "at")
    where = segments.select("node", F.col("run").alias("owner"), "start")
    steps = placed.select("conv_id", "run", "depth", "node", "n_tokens", "last").join(where, "node")
    spans = materialize(steps.repartition("run").sortWithinPartitions("run", "depth")
                        .select("conv_id", "node", "owner", "start", "n_tokens", "last").mapInArrow(
                            _ancestors, "conv_id long, node binary, ancestors array<struct<run:long,from:long,to:long>>, whole array<struct<run:long,from:long,to:long>>"), "chat-spans")
    reach = spans.groupBy("node").agg(F.first("ancestors").alias("ancestors"))
    return segments.join(reach, "node").drop("node", "depth"), spans.where("whole is not null").select("conv_id", "whole")


def _digests(content):
    """Parse each conversation's segments, in order, and digest what they say."""
    def run(batches):
        tokens, current, state = encoder(content.value), None, None

        def close(name, s):
            return (name, s[0], s[1].hexdigest(), s[2], s[3].hexdigest(), s[4])

        for batch in batches:
            out = []
            for conv, ids, start, stop in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "loss_from", "loss_to"))):
                if state is None or conv != current:
                    if state:
                        out.append(close(current, state))
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                written = tokens.decode(ids)
                role, text = written[len(START):-len(END)].split("\n", 1)
                state[0] += 1
                state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                trained = unescape(tokens.decode(ids[4 * start:4 * stop]))
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(written)
            if out:
                yield _rows(out)
        if state:
            yield _rows([close(current, state)])

    def _rows(out):
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                          names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
    return run


def read_back(segments: DataFrame, conversations: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Each conversation as its intervals of the stream give it: turns, digests of them and of the text under the loss."""
    content = segments.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_folder))
    parts = conversations.select("conv_id", F.explode("whole").alias("span")).select("conv_id", "span.*")
    told = parts.join(segments, "run").where("start >= from and start < to").select("conv_id", "position", "ids", "loss_from", "loss_to")
    return told.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        _digests(content), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def round_trip(turns: DataFrame) -> DataFrame:
    """Write conversations as a tree and tell what each one says when read back from it."""
    return read_back(*build(turns))
