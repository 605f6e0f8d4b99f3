"""Operators on client balances.

Each operator takes one of three tables, indicated by its parameter name:

* `holdings`: one balance per client, fund and snapshot date (`balances.prepare_holdings`);
* `movements`: the same rows with a movement tag (`movements.tag_movements`);
* `positions`: one row per client and fund, with its snapshot dates (`balances.list_positions`).

Any balance counts as a holding, including zero and negative balances.
"""
