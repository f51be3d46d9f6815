"""The five domains and the queries and jobs built on the operators."""
