"""tillroll: a Spark warehouse for retail invoice lines.

Raw invoice lines are landed as CSV files, audited by twenty data-quality
probes, cleaned into a silver table, modelled as a star schema (sales fact,
customer and product dimensions) and summarised by ten business reports.
Every step is a DataFrame transformation that Spark plans and distributes;
the load jobs in :mod:`tillroll.plans` store the layers with staged publishes
and the jobs in :mod:`tillroll.streaming` keep them current as data arrives.
"""

__version__ = "0.1.0"
