"""Spark-native fraud analytics for card transactions.

The package joins card payments with their fraud labels, users, cards and merchant
categories; profiles the result; prepares model features; splits the rows by time or
by class; and trains and scores fraud models with metrics suited to rare events.
Everything runs as DataFrame / MLlib jobs so the same code serves a laptop test and a
large cluster.

Sub-packages:

* ``sources``    -- readers and writers with explicit schemas.
* ``functions``  -- column expressions (money, dates, labels, codes).
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning, joins, profiles,
  ranks, features, splits, metrics, models, isolation forest).
* ``plans``      -- named jobs over a folder of input tables.
* ``streaming``  -- Structured Streaming versions of enrichment, monthly rates and scoring.
"""

__version__ = "0.1.0"
