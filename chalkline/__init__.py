"""Order, social-video and site-event analytics for an online school, on Apache Spark."""
