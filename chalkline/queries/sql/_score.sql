-- Weighted reactions per view; null without views.
(2 * like_count::HUGEINT + 3 * comment_count::HUGEINT + 5 * share_count::HUGEINT) / nullif(view_count, 0)
