WITH orphans(child_column, missing_key) AS (
    SELECT 'courses.subject_id', subject_id::VARCHAR FROM courses ANTI JOIN subjects USING (subject_id)
    UNION ALL
    SELECT 'course_orders.course_id', course_id::VARCHAR FROM course_orders ANTI JOIN courses USING (course_id)
    UNION ALL
    SELECT 'course_orders.package_id', package_id::VARCHAR FROM course_orders ANTI JOIN packages USING (package_id)
    UNION ALL
    SELECT 'videos.user_id', user_id FROM videos ANTI JOIN social_users ON social_users.id = user_id
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
