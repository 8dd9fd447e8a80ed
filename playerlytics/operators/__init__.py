"""DataFrame-in / DataFrame-out operators over the player churn tables."""
