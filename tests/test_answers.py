"""Recorded model replies: failed, cut-off and repeated calls. All replies are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os

from redress.operators.answers import current_answers, current_summaries, read_batch_replies
from redress.plans import models


def entry(index, label):
    return {"Index": index, "Sentiment": label, "SentimentScore": {"Positive": 0.1, "Negative": 0.7, "Neutral": 0.1, "Mixed": 0.1}}


def day(n):
    return dt.datetime(2024, 1, n)


def test_latest_answer_outlives_later_failures(spark):
    whole = json.dumps({"ResultList": [entry(2, "MIXED"), entry(0, "NEGATIVE")], "ErrorList": [{"Index": 1, "ErrorCode": "TOO_LONG", "ErrorMessage": "x"}]})
    calls = [(1, day(1), whole), (1, day(1), whole), (2, day(2), whole[:-5]), (3, day(3), ""), (4, day(4), None), (5, day(5), '{"message": "busy"}'),
             (6, day(6), json.dumps({"ResultList": []})), (7, day(7), whole + " {}"), (8, day(8), json.dumps({"ResultList": [entry(0, "POSITIVE")]}))]
    texts = [(1, 0, 100), (1, 0, 100), (1, 1, 101), (1, 2, 102), (1, 3, 103), (2, 0, 100), (3, 0, 104), (4, 0, 105), (5, 0, 106), (6, 0, 107), (7, 0, 102),
             (8, 0, 103), (9, 0, 103), (9, 1, 108), (9, 2, 101)]
    attempts = read_batch_replies(spark.createDataFrame(calls, "call_id long, called_at timestamp, response string"),
                                  spark.createDataFrame(texts, "call_id long, pos int, complaint_id long"))
    got = {r["complaint_id"]: (r["sentiment"], r["error"], r["call_id"], r["attempts"]) for r in current_answers(attempts).collect()}
    assert got == {100: ("NEGATIVE", None, 1, 2), 101: (None, "TOO_LONG", 1, 2), 102: ("MIXED", None, 1, 2), 103: ("POSITIVE", None, 8, 3),
                   104: (None, "call_failed", 3, 1), 105: (None, "call_failed", 4, 1), 106: (None, "call_failed", 5, 1), 107: (None, "no_entry", 6, 1),
                   108: (None, "call_failed", 9, 1)}


def test_answers_are_also_written_as_csv(spark, sf0001, tmp_path):
    answers = models.collect_model_answers_job(spark, sf0001, str(tmp_path)).where("error IS NULL").collect()
    rows = [row for path in glob.glob(os.path.join(tmp_path, "sentiment", "*.csv")) for row in csv.DictReader(open(path))]
    assert sorted(int(r["complaint_id"]) for r in rows) == sorted(a["complaint_id"] for a in answers) and len(rows) > 0
    assert list(rows[0]) == ["complaint_id", "sentiment", "positive_score", "negative_score", "neutral_score", "mixed_score"]


def test_summary_status(spark):
    def reply(*texts):
        return json.dumps({"output": {"message": {"role": "assistant", "content": [*texts]}}})

    good, later = reply({"text": "Late fees."}, 5), reply({"text": "Lost \"post\"."})
    replies = [(1, "A", day(1), good), (2, "A", day(2), later), (2, "A", day(2), later), (3, "A", day(3), later[:-4]), (4, "B", day(1), reply({"text": 7})),
               (5, "B", day(1), reply({"text": ""})), (6, "B", day(1), reply("text")), (7, "B", day(1), None), (8, "D", day(1), good), (9, "E", day(1), good)]
    complaints = [("A", "x"), ("A", None), ("B", "x"), ("C", "x"), ("D", ""), ("D", None), (None, "x")]
    got = current_summaries(spark.createDataFrame(complaints, "company string, narrative string"),
                            spark.createDataFrame(replies, "reply_id long, company string, replied_at timestamp, response string"))
    assert sorted(map(tuple, got.collect())) == [
        ("A", "summarised", 'Lost "post".', 2, 3), ("B", "failed", None, None, 4), ("C", "missing", None, None, 0),
        ("D", "no_narratives", 'No complaint narratives found for "D".', None, 1), ("E", "no_narratives", 'No complaint narratives found for "E".', None, 1)]
