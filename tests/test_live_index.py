"""Publishing to a live index, which a stand-in inside the process plays."""

from __future__ import annotations

import io
import json
import urllib.error

import pytest

from zilex.sources.live_index import SearchServer, publish

DOCUMENT = "name string, counts long, goodsCategory long, nameLen long, pinYin string"


def stand_in(*args, **options):
    """An index for one test. Its class stands in here so that tasks get it by value."""

    class Index:
        """Holds ``ids``. Refuses names with 坏 for good, and everything else in the first
        answer to each request that holds a name with 忙, as well as every first connection."""

        def __init__(self, ids=(), exists=True):
            self.ids, self.exists, self.asked, self.sent, self.requests = set(ids), exists, set(), [], []

        def __call__(self, request, timeout):
            self.requests.append(request)
            path = request.full_url.split("/", 3)[3]
            if path == "words":
                if not self.exists:
                    raise urllib.error.HTTPError(request.full_url, 404, "missing", {}, None)
                return io.BytesIO()
            if path == "_nodes/http":
                return io.BytesIO(json.dumps({"nodes": {"a": {"http": {"publish_address": "host/10.0.0.7:9201"}}}}).encode())
            if request.data not in self.asked:
                self.asked.add(request.data)
                raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, None)
            if "_mget" in path:
                return io.BytesIO(json.dumps({"docs": [{"found": i in self.ids} for i in json.loads(request.data)["ids"]]}).encode())
            names = [json.loads(line)["index"]["_id"] for line in request.data.decode().split("\n")[:-1:2]]
            states = []
            for name in names:
                late = "忙" in name and name not in self.sent
                self.sent.append(name)
                states.append(400 if "坏" in name else 429 if late else 200 if name in self.ids else 201)
                if states[-1] < 300:
                    self.ids.add(name)
            return io.BytesIO(json.dumps({"items": [{"index": {"status": s}} for s in states]}).encode())

    return Index(*args, **options)


def documents(spark, names):
    return spark.createDataFrame([(n, 5, 1, 2, "p\nq") for n in names], DOCUMENT)


def test_every_document_has_its_result(spark, scratch):
    server = SearchServer(opener=stand_in({"红茶", "坏酒"}), batch_size=2, first_wait=0)
    docs = documents(spark, ["红茶", "花茶", "坏茶", "坏酒", "忙茶", "忙酒", "红\"酒"])
    got = {r.doc_id: r.result for r in publish(docs, server, scratch, "words").collect()}
    assert got == {"红茶": "updated", "花茶": "created", "坏茶": "failed", "坏酒": "failed", "忙茶": "created", "忙酒": "created", '红"酒': "created"}


def test_only_what_was_refused_for_the_moment_is_sent_again():
    index = stand_in()
    server = SearchServer(opener=index, first_wait=0)
    lines = [(json.dumps({"index": {"_id": name}}), "{}") for name in ("茶", "忙茶", "坏茶")]
    assert server.send(lines) == [True, True, False]
    assert index.sent == ["茶", "忙茶", "坏茶", "忙茶"]


def test_an_index_that_stays_busy_is_an_error():
    def busy(request, timeout):
        return io.BytesIO(json.dumps({"items": [{"index": {"status": 429}}]}).encode())

    with pytest.raises(OSError, match="too busy for 1 documents"):
        SearchServer(opener=busy, first_wait=0, attempts=3).send([("{}", "{}")])


def test_options(spark, scratch):
    """The user and password are made up for the test."""
    index = stand_in(exists=False)
    server = SearchServer(("one", "two:9300"), 9400, "reader", "made up", https=True, auto_create=False, opener=index, first_wait=0)
    with pytest.raises(ValueError, match="no index words"):
        publish(documents(spark, ["茶"]), server, scratch, "words")
    assert index.requests[0].get_header("Authorization") == "Basic cmVhZGVyOm1hZGUgdXA="
    server.held("words", ["茶"])
    assert [r.full_url.split("/")[2] for r in index.requests[1:]] == ["one:9400", "two:9300"]
    assert server.all_nodes() == ("10.0.0.7:9201",)


def test_no_documents(spark, scratch):
    assert publish(documents(spark, ["茶"]).limit(0), SearchServer(opener=stand_in()), scratch, "words").collect() == []
