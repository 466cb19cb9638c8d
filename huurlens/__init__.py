"""huurlens: turn stored web responses of rental-agency sites into one typed listing table.

The library works on a response store (captured HTML pages and JSON feeds) and never
fetches anything itself.  Every job is a Spark DataFrame plan:

* ``sources``   reading the response store, feeds, CSV exports; writing JSON/CSV/XML.
* ``functions`` column expressions that clean Dutch listing text (prices, areas, addresses).
* ``operators`` table-to-table steps: one HTML extraction pass per page, link following,
  page walks, stop rules, feed filters, listing projection and reject routing.
* ``plans``     end-to-end jobs: one per site profile, the stacked listing table, and the
  analytics built on it.
* ``streaming`` Structured Streaming versions of the record-level jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
