FROM {{insert_new_videos}} ANTI JOIN videos USING (id)
