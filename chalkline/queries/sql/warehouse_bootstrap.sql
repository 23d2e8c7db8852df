WITH good_subjects AS (FROM subjects WHERE length(subject_name) <= 100),
good_courses AS (
    FROM courses WHERE length(course_name) <= 255 AND subject_id IN (SELECT subject_id FROM good_subjects)
),
good_packages AS (FROM packages WHERE length(package_name) <= 255),
good_orders AS (
    FROM course_orders
    WHERE length(payment_status) <= 20
      AND (course_id IS NULL OR course_id IN (SELECT course_id FROM good_courses))
      AND (package_id IS NULL OR package_id IN (SELECT package_id FROM good_packages))
),
good_users AS (
    FROM social_users WHERE greatest(length(id), length(username), length(display_name)) <= 255
),
good_videos AS (
    FROM videos WHERE length(id) <= 255 AND (user_id IS NULL OR user_id IN (SELECT id FROM good_users))
),
counts(table_name, loaded_rows, all_rows) AS (
    SELECT 'subjects', count(*), (SELECT count(*) FROM subjects) FROM good_subjects
    UNION ALL SELECT 'courses', count(*), (SELECT count(*) FROM courses) FROM good_courses
    UNION ALL SELECT 'packages', count(*), (SELECT count(*) FROM packages) FROM good_packages
    UNION ALL SELECT 'course_orders', count(*), (SELECT count(*) FROM course_orders) FROM good_orders
    UNION ALL SELECT 'social_users', count(*), (SELECT count(*) FROM social_users) FROM good_users
    UNION ALL SELECT 'videos', count(*), (SELECT count(*) FROM videos) FROM good_videos
)
SELECT table_name, loaded_rows, all_rows - loaded_rows AS rejected_rows FROM counts
