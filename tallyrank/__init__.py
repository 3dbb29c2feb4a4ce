"""tallyrank: word counts over title collections and popularity over link graphs, on Spark.

Two families of jobs share two parsing pipelines:

* title jobs split title lines into lowercased words, drop stop words, count the
  words and report the most frequent ones and statistics about them;
* link jobs parse adjacency lines (``SRC: DST DST ...``) into a directed
  multigraph and derive in-degrees, orphan pages, the most linked pages and
  competition ranks of chosen pages ("leagues").

Every job is a DataFrame plan built from Spark's own expressions; Python only
wires the plan together.
"""

__version__ = "0.1.0"
