"""Publishing documents to a running search index, with an answer for every document."""

from __future__ import annotations

import base64
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from zilex import settings
from zilex.sources import files
from zilex.sources.search_index import DOC_FIELDS, bulk_pairs
from zilex.sources.tables import DOCUMENT

# Answers that mean "not now": too many requests, and a node or a gateway that is busy.
BUSY = (429, 502, 503, 504)
RESULTS = "doc_id string, result string"


@dataclass(frozen=True)
class SearchServer:
    """How to reach the index.

    With ``wan_only``, requests go to the named ``nodes`` only; otherwise those are asked
    for all nodes of their cluster, and tasks spread over them. Without ``auto_create``,
    publishing to an index that doesn't exist is an error. ``opener`` replaces
    ``urllib.request.urlopen``, for example to add certificates.
    """

    nodes: tuple[str, ...] = ("localhost",)
    port: int = 9200
    user: str | None = None
    password: str | None = None
    https: bool = False
    auto_create: bool = True
    wan_only: bool = True
    batch_size: int = 1000
    attempts: int = 8
    first_wait: float = 0.5
    timeout: float = 60.0
    opener: Callable | None = None

    def _open(self, node: str, method: str, path: str, body: bytes | None) -> dict:
        address = node if ":" in node else f"{node}:{self.port}"
        headers = {"Content-Type": "application/x-ndjson"}
        if self.user is not None:
            headers["Authorization"] = "Basic " + base64.b64encode(f"{self.user}:{self.password or ''}".encode()).decode()
        url = f"{'https' if self.https else 'http'}://{address}/{path}"
        request = urllib.request.Request(url, data=body, headers=headers, method=method)
        with (self.opener or urllib.request.urlopen)(request, timeout=self.timeout) as response:
            return json.loads(response.read() or b"{}")

    def ask(self, method: str, path: str, body: bytes | None = None, turn: int = 0) -> dict:
        """The answer to one request. A node that is busy or out of reach is passed over
        for the next one, with growing waits."""
        for attempt in range(self.attempts):
            try:
                return self._open(self.nodes[(turn + attempt) % len(self.nodes)], method, path, body)
            except urllib.error.HTTPError as error:
                if error.code not in BUSY or attempt == self.attempts - 1:
                    raise
            except OSError:
                if attempt == self.attempts - 1:
                    raise
            self.wait(attempt)
        raise ValueError("attempts must be at least 1")

    def wait(self, attempt: int) -> None:
        time.sleep(self.first_wait * 2**attempt)

    def has_index(self, index: str) -> bool:
        try:
            self.ask("HEAD", index)
        except urllib.error.HTTPError as error:
            if error.code == 404:
                return False
            raise
        return True

    def all_nodes(self) -> tuple[str, ...]:
        """The addresses that the cluster's nodes publish."""
        found = self.ask("GET", "_nodes/http").get("nodes", {}).values()
        return tuple(sorted(node["http"]["publish_address"].rpartition("/")[2] for node in found if "http" in node)) or self.nodes

    def held(self, index: str, ids: list[str], turn: int = 0) -> list[bool]:
        """Whether the index holds each id."""
        body = json.dumps({"ids": ids}).encode()
        return [bool(doc.get("found")) for doc in self.ask("POST", f"{index}/_mget?_source=false", body, turn)["docs"]]

    def send(self, lines: list[tuple[str, str]], turn: int = 0) -> list[bool]:
        """Sends (action, document) lines; tells for each whether the index took it.

        Those that it refused for the moment are sent again by themselves. If some are
        still refused after the last attempt, that is an error, not an answer.
        """
        taken: list[bool] = [False] * len(lines)
        waiting = list(range(len(lines)))
        for attempt in range(self.attempts):
            body = "".join(f"{lines[i][0]}\n{lines[i][1]}\n" for i in waiting).encode()
            answers = self.ask("POST", "_bulk", body, turn)["items"]
            states = [next(iter(answer.values()))["status"] for answer in answers]
            for i, state in zip(waiting, states, strict=True):
                taken[i] = state < 300
            waiting = [i for i, state in zip(waiting, states, strict=True) if state in BUSY]
            if not waiting:
                return taken
            self.wait(attempt)
        raise OSError(f"the index is still too busy for {len(waiting)} documents")


def _batches(rows: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    return chain.from_iterable((batch.slice(at, size) for at in range(0, batch.num_rows, size)) for batch in rows)


def publish(docs: DataFrame, server: SearchServer, out: str, index: str = settings.INDEX_NAME) -> DataFrame:
    """Sends every document to the index, with its name as id; returns (doc_id, result).

    A document replaces the one with its id, and none is deleted. ``result`` is 'created'
    if the index held no such id before, 'updated' if it did, and 'failed' if the index
    refused the document for good; other documents are sent nevertheless.

    Which ids the index holds is asked and stored (in ``out``/held) before anything is
    sent. A request or a whole task that runs twice therefore changes no result, only
    sends the same documents again.
    """
    spark = docs.sparkSession
    if not server.auto_create and not server.has_index(index):
        raise ValueError(f"there is no index {index}, and it may not be created")
    if not server.wan_only:
        server = SearchServer(**{**vars(server), "nodes": server.all_nodes()})

    def look_up(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in ids:
            parts = [batch.slice(at, server.batch_size).to_pylist() for at in range(0, len(batch), server.batch_size)]
            yield pa.array(list(chain.from_iterable(server.held(index, part, turn) for turn, part in enumerate(parts))), pa.bool_())

    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(_batches(rows, server.batch_size)):
            lines = zip(batch.column("action").to_pylist(), batch.column("document").to_pylist(), strict=True)
            taken = server.send(list(lines), turn)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held"), pa.array(taken)], ["doc_id", "held", "taken"])

    # The documents are stored with the answer; their request lines, many times longer, are not.
    held = F.arrow_udf(look_up, "boolean").asNondeterministic()(settings.ID_FIELD)
    files.write_parquet(docs.select(*DOC_FIELDS, held.alias("held")), f"{out}/held")
    stored = files.read_parquet(spark, f"{out}/held", StructType([*DOCUMENT.fields, StructField("held", BooleanType())]))
    sent = bulk_pairs(stored, index, keep=("held",)).mapInArrow(send, "doc_id string, held boolean, taken boolean")
    result = F.when(~F.col("taken"), "failed").when(F.col("held"), "updated").otherwise("created")
    files.write_parquet(sent.select("doc_id", result.alias("result")), f"{out}/results")
    return files.read_parquet(spark, f"{out}/results", RESULTS)
