"""termweight: term weighting of large document collections on Spark.

A corpus is a directory listing plus the line scan of its files.  From these the
library tokenizes and cleans text, counts terms, sizes documents, builds
vocabularies and inverted indexes, and scores how distinctive each word is in
each document, for any number of corpora in one job.  It also reads and
writes the tab-separated stage files of earlier runs, reconciles runs, keeps
vocabularies current from a stream of file changes, and offers sketches and
similarity searches over the weights.

Every operator is a DataFrame transformation built from Spark's own expressions.
"""

from termweight.session import local_session, workspace

__all__ = ["local_session", "workspace"]
