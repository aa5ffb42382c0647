"""calltally: which contracts do multisig wallets call, and through which protocols.

A library of PySpark DataFrame jobs over raw wallet transactions. It slices call
destinations out of execution calldata, unpacks batched calls, ranks contracts,
attaches labels, contract types and token symbols from stored lookup tables, and
rolls the result up by protocol. Every job is a plan of built-in Spark
expressions; nothing is collected to the driver.
"""

DEFAULT_AS_OF = "2025-07-01 00:00:00"
"""Reporting instant the recent-window reports are pinned to unless given one."""
