"""Decode a column of full-size JPEG images with the JVM's built-in ImageIO codec.

Spark only exposes this codec for files, so a small Java UDF applies it to binary payloads. The UDF
is compiled with Spark's bundled Janino compiler, so nothing has to be installed on the cluster.
"""

import io
import zipfile

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelsift.sources.files import write_file
from reelsift.workspace import new_scratch_path

_UDF_NAME = "reelsift_jpeg_bitmap"
_JAR_CONFIG_KEY = "spark.reelsift.jpegJar"
_JAVA_SOURCE = """
import java.awt.image.BufferedImage;
import javax.imageio.ImageReader;

public class JpegBitmap implements org.apache.spark.sql.api.java.UDF1 {
    static final long MAX_PIXELS = 1L << 26;

    public Object call(Object payload) throws Exception {
        if (payload == null) return null;
        ImageReader reader =
            (ImageReader) javax.imageio.ImageIO.getImageReadersByFormatName("jpeg").next();
        CutOff cutOff = new CutOff();
        reader.addIIOReadWarningListener(cutOff);
        try {
            reader.setInput(new javax.imageio.stream.MemoryCacheImageInputStream(
                new java.io.ByteArrayInputStream((byte[]) payload)), true, true);
            if ((long) reader.getWidth(0) * reader.getHeight(0) > MAX_PIXELS) return new byte[0];
            BufferedImage picture = reader.read(0);
            if (cutOff.happened) return null;
            int width = picture.getWidth(), height = picture.getHeight();
            byte[] values = (byte[]) picture.getRaster().getDataElements(0, 0, width, height, null);
            return java.nio.ByteBuffer.allocate(8 + values.length)
                .putInt(height).putInt(width).put(values).array();
        } catch (java.io.IOException badData) {
            return null;
        } catch (RuntimeException badData) {
            return null;
        } finally {
            reader.dispose();
        }
    }

    static class CutOff implements javax.imageio.event.IIOReadWarningListener {
        boolean happened;

        public void warningOccurred(ImageReader source, String warning) {
            if (warning.matches("(?is).*(truncated|premature).*")) happened = true;
        }
    }
}
"""


def jpeg_to_bitmap(spark: SparkSession, payload: Column | str) -> Column:
    """Decode a JPEG to the format that ``decode_bitmap`` reads; null if truncated or undecodable.

    An image that declares over 2^26 pixels could exhaust executor memory, so it yields empty bytes.
    """
    if not spark.conf.get(_JAR_CONFIG_KEY, None):
        _register_udf(spark)
    return F.call_udf(_UDF_NAME, payload)


def is_oversized(bitmap: Column | str) -> Column:
    """Return whether ``jpeg_to_bitmap`` skipped the image for exceeding the pixel limit."""
    return F.octet_length(bitmap).eqNullSafe(0)


def _register_udf(spark: SparkSession) -> None:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(_JAVA_SOURCE)
    buffer = io.BytesIO()
    jar_path = f"{new_scratch_path(spark, 'jpeg')}.jar"
    with zipfile.ZipFile(buffer, "w") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{class_name}.class", bytes(bytecode))
    write_file(spark, jar_path, buffer.getvalue())
    spark._jsc.addJar(jar_path)
    java_udf = compiler.getClassLoader().loadClass("JpegBitmap").newInstance()
    return_type = spark._jvm.org.apache.spark.sql.types.DataTypes.BinaryType
    spark._jsparkSession.udf().register(_UDF_NAME, java_udf, return_type)
    spark.conf.set(_JAR_CONFIG_KEY, jar_path)
