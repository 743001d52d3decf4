"""lotledger: listing snapshots of a used-car marketplace as Spark jobs.

Stored result pages and crawled rows go in. Out come the listing, payment-plan
and sale-status tables, with sales inferred from absence and relists from
return, and the inventory and sales reports built on them. Subpackages:
``sources`` (readers, sinks, versioned state), ``functions`` (column
expressions and the page helper), ``operators`` (DataFrame operators),
``plans`` (jobs over a folder of tables) and ``streaming`` (stream jobs).
"""
