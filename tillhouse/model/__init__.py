"""The warehouse data model: staging views, change history and the star schema built on them."""
